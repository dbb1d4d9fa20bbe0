-- The event table after every topic message was upserted by key; the latest message wins.
-- with decoded_messages
, latest AS (
  SELECT coreid, published_at, data, event, ttl FROM fields
  WHERE coreid IS NOT NULL AND published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coreid, published_at ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
events AS (
  SELECT * FROM latest
  UNION ALL
  SELECT s.* FROM stored_events s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.coreid = s.coreid AND l.published_at = s.published_at))
SELECT coreid, published_at, data, event, ttl FROM events
