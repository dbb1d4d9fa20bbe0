-- Topic records decoded into typed messages: strings as text, other JSON as compact text.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_messages),
msg AS (
  SELECT "partition", "offset", "timestamp", j
  FROM (SELECT *, try_cast(decode(value) AS JSON) AS j FROM rec)
  WHERE json_type(j) = 'OBJECT')
SELECT "partition", "offset", "timestamp",
  CASE json_type(j, '$.coreid') WHEN 'VARCHAR' THEN j->>'$.coreid' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.coreid')::VARCHAR END AS coreid,
  CASE json_type(j, '$.published_at') WHEN 'VARCHAR' THEN j->>'$.published_at' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.published_at')::VARCHAR END AS published_at,
  CASE json_type(j, '$.data') WHEN 'VARCHAR' THEN j->>'$.data' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.data')::VARCHAR END AS data,
  CASE json_type(j, '$.event') WHEN 'VARCHAR' THEN j->>'$.event' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event')::VARCHAR END AS event,
  CASE WHEN json_type(j, '$.ttl') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(j, '$.ttl')::VARCHAR AS BIGINT) END AS ttl
FROM msg
