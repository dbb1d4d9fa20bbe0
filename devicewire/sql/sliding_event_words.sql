-- Event words over 60-second arrival windows starting every 20 seconds.
-- with decoded_messages
, starts AS (
  SELECT floor(epoch_us("timestamp") / 20000000) * 20 AS last_start, event FROM fields WHERE event_is_text),
windows AS (
  SELECT unnest([last_start - 40, last_start - 20, last_start]) AS s, event FROM starts)
SELECT to_timestamp(s) AS window_start, w AS event_word, count(*) AS count
FROM (SELECT s, unnest(string_split(event, ' ')) AS w FROM windows) GROUP BY 1, 2
