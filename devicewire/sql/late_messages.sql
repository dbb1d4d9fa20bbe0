-- Messages that arrived more than five minutes after they were published.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_messages),
msg AS (
  SELECT "partition", "offset", "timestamp", j->>'$.coreid' AS coreid, j->>'$.published_at' AS published_at
  FROM (SELECT *, try_cast(decode(value) AS JSON) AS j FROM rec)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.coreid') = 'VARCHAR' AND json_type(j, '$.published_at') = 'VARCHAR'),
timed AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(try_strptime(published_at, '%Y-%m-%d %H:%M:%S.%f'))) / 1e6 AS lag_seconds
  FROM msg)
SELECT "partition", "offset", coreid, published_at, "timestamp", lag_seconds FROM timed WHERE lag_seconds > 300
