-- The event table after the accepted feed rows were upserted; the highest seq wins.
-- with validated_feed
, latest AS (
  SELECT coreid, published_at, data, event, ttl FROM v WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY coreid, published_at ORDER BY seq DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT s.* FROM stored_events s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.coreid = s.coreid AND l.published_at = s.published_at)
