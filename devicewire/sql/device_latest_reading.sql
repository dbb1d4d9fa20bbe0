-- Latest publish time of every (device, event name) with its data and ttl.
SELECT coreid, event, published_at, data, ttl FROM stored_events
WHERE event IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coreid, event ORDER BY published_at DESC) = 1
