-- after notifications
SELECT post_id, "TopicArn", "Message", "SubscribeURL" FROM envelopes WHERE error IS NULL AND "Type" = 'SubscriptionConfirmation'
