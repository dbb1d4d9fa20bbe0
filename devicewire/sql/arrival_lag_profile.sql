-- Per arrival hour: messages, late messages and the largest lag.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_messages),
msg AS (
  SELECT "timestamp", j->>'$.published_at' AS published_at
  FROM (SELECT *, try_cast(decode(value) AS JSON) AS j FROM rec)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.coreid') = 'VARCHAR' AND json_type(j, '$.published_at') = 'VARCHAR'),
timed AS (
  SELECT "timestamp", (epoch_us("timestamp") - epoch_us(try_strptime(published_at, '%Y-%m-%d %H:%M:%S.%f'))) / 1e6 AS lag
  FROM msg WHERE try_strptime(published_at, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL)
SELECT date_trunc('hour', "timestamp") AS arrival_hour, count(*) AS messages,
       count(*) FILTER (WHERE lag > 300) AS late_messages, max(lag) AS max_lag_seconds
FROM timed GROUP BY 1
