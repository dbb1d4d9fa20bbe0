-- Every stored row with the day of its publish time.
SELECT coreid, published_at, data, event, ttl, CAST(substr(published_at, 1, 10) AS DATE) AS day
FROM stored_events
