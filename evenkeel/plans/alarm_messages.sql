-- after telemetry
SELECT message_id, json_object('ID', "ID", 'Type', "Type")::VARCHAR AS value FROM alarms
