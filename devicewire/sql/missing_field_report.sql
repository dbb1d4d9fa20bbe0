-- Records that are not JSON objects or have no top-level key event.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", value FROM topic_messages)
SELECT "partition", "offset", decode(value) AS value
FROM (SELECT *, try_cast(decode(value) AS JSON) AS j FROM rec)
WHERE json_type(j) IS DISTINCT FROM 'OBJECT' OR NOT list_contains(json_keys(j), 'event')
