-- Distinct devices per day of publish time.
SELECT CAST(substr(published_at, 1, 10) AS DATE) AS day, count(DISTINCT coreid) AS devices
FROM stored_events GROUP BY 1
