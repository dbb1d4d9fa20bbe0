-- The feed without rows whose body is empty.
SELECT seq, received_at, event, body FROM feed_events WHERE length(body) > 0
