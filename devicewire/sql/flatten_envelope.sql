-- The four body fields as text next to the event name, for bodies that are JSON objects.
WITH f AS (SELECT seq, event, try_cast(body AS JSON) AS j FROM feed_events WHERE length(body) > 0)
SELECT seq, event,
  CASE json_type(j, '$.data') WHEN 'VARCHAR' THEN j->>'$.data' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.data')::VARCHAR END AS data,
  CASE json_type(j, '$.published_at') WHEN 'VARCHAR' THEN j->>'$.published_at' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.published_at')::VARCHAR END AS published_at,
  CASE json_type(j, '$.ttl') WHEN 'VARCHAR' THEN j->>'$.ttl' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.ttl')::VARCHAR END AS ttl,
  CASE json_type(j, '$.coreid') WHEN 'VARCHAR' THEN j->>'$.coreid' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.coreid')::VARCHAR END AS coreid
FROM f WHERE json_type(j) = 'OBJECT'
