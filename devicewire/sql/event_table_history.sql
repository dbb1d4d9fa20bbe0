-- Every version of each event row; a message that changes nothing starts none.
-- with decoded_messages
, every AS (
  SELECT coreid, published_at, "timestamp" AS valid_from, data, event, ttl FROM fields
  WHERE coreid IS NOT NULL AND published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coreid, published_at, "timestamp" ORDER BY "partition" DESC, "offset" DESC) = 1
  UNION ALL
  SELECT coreid, published_at, NULL, data, event, ttl FROM stored_events),
changed AS (
  SELECT *, row_number() OVER k AS n, (data, event, ttl) IS NOT DISTINCT FROM lag((data, event, ttl)) OVER k AS same FROM every
  WINDOW k AS (PARTITION BY coreid, published_at ORDER BY valid_from NULLS FIRST))
SELECT coreid, published_at, row_number() OVER k AS version, data, event, ttl, valid_from, lead(valid_from) OVER k AS valid_to
FROM changed WHERE n = 1 OR NOT same
WINDOW k AS (PARTITION BY coreid, published_at ORDER BY valid_from NULLS FIRST)
