-- Notification envelopes and the object records inside them.
valid_posts AS (SELECT post_id, body, CASE WHEN json_valid(body) THEN body END AS v FROM sns_posts),
posts AS (
  SELECT post_id, body, coalesce(json_type(v) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
  FROM valid_posts
),
envelopes AS (
  SELECT post_id, body,
         json_extract_string(j, '$.Type') AS "Type",
         json_extract_string(j, '$.MessageId') AS "MessageId",
         json_extract_string(j, '$.TopicArn') AS "TopicArn",
         json_extract_string(j, '$.Subject') AS "Subject",
         json_extract_string(j, '$.Message') AS "Message",
         CAST(TRY_CAST(json_extract_string(j, '$.Timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) AS "Timestamp",
         json_extract_string(j, '$.SubscribeURL') AS "SubscribeURL",
         CASE WHEN NOT ok THEN 'invalid_envelope' END AS error
  FROM posts
),
candidates AS (
  SELECT post_id, body, CASE WHEN json_valid("Message") THEN "Message" END AS mv
  FROM envelopes
  WHERE error IS NULL AND "Type" IS DISTINCT FROM 'SubscriptionConfirmation'
),
messages AS (
  SELECT post_id, body,
         CAST(coalesce(CASE WHEN json_type(mv, '$.Records') = 'ARRAY'
                            THEN json_array_length(mv, '$.Records') END, 0) AS BIGINT) AS n_records,
         coalesce(json_type(mv) = 'OBJECT', false) AS msg_ok,
         CASE WHEN json_type(mv) = 'OBJECT' THEN mv END AS "Message"
  FROM candidates
),
record_rows AS (
  SELECT m.post_id, CAST(i AS INTEGER) AS record_index,
         json_extract_string(m."Message", '$.Records[' || i || '].eventName') AS "eventName",
         json_extract_string(m."Message", '$.Records[' || i || '].s3.bucket.name') AS bucket,
         json_extract_string(m."Message", '$.Records[' || i || '].s3.object.key') AS object_key,
         TRY_CAST(json_extract(m."Message", '$.Records[' || i || '].s3.object.size') AS BIGINT) AS size,
         CAST(NULL AS VARCHAR) AS error
  FROM messages m, range(m.n_records) AS r(i)
  WHERE m.msg_ok AND m.n_records > 0
),
failed_rows AS (
  SELECT post_id, CAST(NULL AS INTEGER) AS record_index, CAST(NULL AS VARCHAR) AS "eventName",
         CAST(NULL AS VARCHAR) AS bucket, CAST(NULL AS VARCHAR) AS object_key,
         CAST(NULL AS BIGINT) AS size,
         CASE WHEN NOT msg_ok THEN 'invalid_message' ELSE 'no_records' END AS error
  FROM messages
  WHERE NOT msg_ok OR n_records = 0
),
events AS (SELECT * FROM record_rows UNION ALL SELECT * FROM failed_rows),
outcomes AS (
  SELECT e.post_id,
         CASE WHEN e.error IS NULL AND e."Type" = 'SubscriptionConfirmation' THEN 'subscription'
              WHEN e.error IS NOT NULL OR NOT m.msg_ok OR m.n_records = 0 THEN 'rejected'
              ELSE 'objects' END AS outcome,
         CAST(CASE WHEN e.error IS NULL AND m.msg_ok AND m.n_records > 0 THEN m.n_records ELSE 0 END AS INTEGER) AS records,
         coalesce(e.error, CASE WHEN m.post_id IS NOT NULL AND NOT m.msg_ok THEN 'invalid_message'
                                WHEN m.post_id IS NOT NULL AND m.n_records = 0 THEN 'no_records' END) AS error,
         e.body
  FROM envelopes e LEFT JOIN messages m ON e.post_id = m.post_id
)
