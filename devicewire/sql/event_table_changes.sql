-- Rows that the topic adds to the event table or gives other values, with the values before and after.
-- with decoded_messages
, latest AS (
  SELECT coreid, published_at, data, event, ttl FROM fields
  WHERE coreid IS NOT NULL AND published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coreid, published_at ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT l.coreid, l.published_at, CASE WHEN s.coreid IS NULL THEN 'insert' ELSE 'update' END AS change,
  s.data AS old_data, s.event AS old_event, s.ttl AS old_ttl, l.data AS new_data, l.event AS new_event, l.ttl AS new_ttl
FROM latest l LEFT JOIN stored_events s USING (coreid, published_at)
WHERE s.coreid IS NULL OR (s.data, s.event, s.ttl) IS DISTINCT FROM (l.data, l.event, l.ttl)
