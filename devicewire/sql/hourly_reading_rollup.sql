-- Count, min, max and mean of numeric readings per event name and hour.
SELECT event, hour, count(*) AS readings, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT event, date_trunc('hour', strptime(published_at, '%Y-%m-%d %H:%M:%S.%f')) AS hour,
             CAST(data AS DOUBLE) AS v
      FROM stored_events
      WHERE event IS NOT NULL AND regexp_full_match(data, '-?[0-9]+(\.[0-9]+)?'))
GROUP BY event, hour
