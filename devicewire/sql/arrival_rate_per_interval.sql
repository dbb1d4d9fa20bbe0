-- Records per 5-second arrival interval aligned to the Unix epoch.
SELECT to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5) AS interval_start, count(*) AS records
FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages)
GROUP BY 1
