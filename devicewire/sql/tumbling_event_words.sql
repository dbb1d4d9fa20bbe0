-- Event words per 20-second arrival window aligned to the Unix epoch.
-- with decoded_messages
SELECT to_timestamp(floor(epoch_us("timestamp") / 20000000) * 20) AS window_start, event_word, count(*) AS count
FROM (SELECT "timestamp", unnest(string_split(event, ' ')) AS event_word FROM fields WHERE event_is_text)
GROUP BY 1, 2
