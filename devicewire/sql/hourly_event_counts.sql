-- Rows per hour of publish time and event name.
SELECT date_trunc('hour', strptime(published_at, '%Y-%m-%d %H:%M:%S.%f')) AS hour, event, count(*) AS rows
FROM stored_events GROUP BY 1, 2
