-- The first twenty stored rows in key order.
SELECT coreid, published_at, data, event, ttl FROM stored_events
ORDER BY coreid, published_at LIMIT 20
