-- Numeric readings more than three population deviations from their group mean.
WITH r AS (
  SELECT coreid, published_at, event, CAST(data AS DOUBLE) AS value FROM stored_events
  WHERE event IS NOT NULL AND regexp_full_match(data, '-?[0-9]+(\.[0-9]+)?')),
s AS (
  SELECT coreid, event, avg(value) AS mean, stddev_pop(value) AS stddev FROM r
  GROUP BY coreid, event HAVING count(*) >= 10 AND stddev_pop(value) > 0)
SELECT r.coreid, r.published_at, r.event, r.value, s.mean, s.stddev
FROM r JOIN s ON r.coreid = s.coreid AND r.event = s.event
WHERE abs(r.value - s.mean) > 3 * s.stddev
