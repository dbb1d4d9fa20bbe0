-- Both recent-words tables, tagged by table, from one read of the topic.
-- with decoded_messages
, per_window_e AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 20000000) * 20) AS window_start, w, count(*) AS n
  FROM (SELECT "timestamp", unnest(string_split(event, ' ')) AS w FROM fields WHERE event_is_text) GROUP BY 1, 2),
last_e AS (SELECT w, arg_max(n, window_start) AS n, max(window_start) AS window_start FROM per_window_e GROUP BY w),
recent_e AS (
  SELECT w AS event_word, n AS count, window_start AS last_window_start FROM last_e
  UNION ALL
  SELECT word, count, NULL FROM word_count_state
  WHERE counts_table = 'recent_event_words' AND word NOT IN (SELECT w FROM last_e))
, per_window_d AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 20000000) * 20) AS window_start, w, count(*) AS n
  FROM (SELECT "timestamp", unnest(string_split(data, ' ')) AS w FROM fields WHERE data_is_text) GROUP BY 1, 2),
last_d AS (SELECT w, arg_max(n, window_start) AS n, max(window_start) AS window_start FROM per_window_d GROUP BY w),
recent_d AS (
  SELECT w AS data_word, n AS count, window_start AS last_window_start FROM last_d
  UNION ALL
  SELECT word, count, NULL FROM word_count_state
  WHERE counts_table = 'recent_data_words' AND word NOT IN (SELECT w FROM last_d))
SELECT 'recent_event_words' AS counts_table, event_word AS word, count FROM recent_e
UNION ALL
SELECT 'recent_data_words', data_word, count FROM recent_d
