-- Count, min, max and mean of numeric readings per device and event name.
SELECT coreid, event, count(*) AS readings, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT coreid, event, CAST(data AS DOUBLE) AS v FROM stored_events
      WHERE event IS NOT NULL AND regexp_full_match(data, '-?[0-9]+(\.[0-9]+)?'))
GROUP BY coreid, event
