-- Per top-level field of the messages: how many have it, by JSON kind.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", value FROM topic_messages),
msg AS (
  SELECT j FROM (SELECT try_cast(decode(value) AS JSON) AS j FROM rec) WHERE json_type(j) = 'OBJECT'),
f AS (SELECT j, unnest(json_keys(j)) AS field FROM msg),
k AS (SELECT field, json_type(j, '$."' || replace(field, '"', '\"') || '"') AS kind FROM f)
SELECT field, count(*) AS messages,
  count(*) FILTER (WHERE kind = 'NULL') AS null_values,
  count(*) FILTER (WHERE kind = 'VARCHAR') AS string_values,
  count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS number_values,
  count(*) FILTER (WHERE kind IN ('BOOLEAN', 'OBJECT', 'ARRAY')) AS other_values
FROM k GROUP BY field
