-- after notifications
SELECT post_id, "Type", "MessageId", "TopicArn", "Subject", "Message", "Timestamp", "SubscribeURL", error FROM envelopes
