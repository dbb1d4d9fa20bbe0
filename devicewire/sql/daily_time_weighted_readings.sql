-- Mean of each device's readings per event name and day, each weighted by the time until the next one.
WITH r AS (
  SELECT coreid, event, try_strptime(published_at, '%Y-%m-%d %H:%M:%S.%f') AS t, CAST(data AS DOUBLE) AS value
  FROM stored_events WHERE event IS NOT NULL AND regexp_full_match(data, '-?[0-9]+(\.[0-9]+)?')),
held AS (
  SELECT *, lead(t) OVER (PARTITION BY coreid, event ORDER BY t, value) AS until FROM r WHERE t IS NOT NULL),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', t)::TIMESTAMP, date_trunc('day', until)::TIMESTAMP, INTERVAL 1 DAY)) AS day
  FROM held WHERE until IS NOT NULL),
parts AS (
  SELECT *, epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(t, day)) AS us FROM days)
SELECT coreid, event, day::DATE AS day, sum(us) / 1e6 AS held_seconds, sum(value * us) / sum(us) AS mean_value
FROM parts GROUP BY 1, 2, 3 HAVING sum(us) > 0
