-- Devices per day of their first publish time.
SELECT CAST(substr(first, 1, 10) AS DATE) AS day, count(*) AS new_devices
FROM (SELECT coreid, min(published_at) AS first FROM stored_events GROUP BY coreid)
GROUP BY 1
