-- Sessions of each device, split wherever 30 minutes pass without an event.
WITH t AS (SELECT coreid, strptime(published_at, '%Y-%m-%d %H:%M:%S.%f') AS t FROM stored_events),
g AS (
  SELECT coreid, t,
         CASE WHEN lag(t) OVER w IS NULL
                OR (epoch_us(t) - epoch_us(lag(t) OVER w)) / 1e6 > 1800 THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY coreid ORDER BY t)),
n AS (SELECT coreid, t, sum(s) OVER (PARTITION BY coreid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT coreid, min(t) AS session_start, max(t) AS session_end, count(*) AS events
FROM n GROUP BY coreid, sid
