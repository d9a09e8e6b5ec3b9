SELECT * EXCLUDE (enqueued_at) FROM feed_messages
