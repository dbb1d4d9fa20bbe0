-- Recent data words: each word's count in the last 20-second window it occurred in.
-- with decoded_messages
, per_window AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 20000000) * 20) AS window_start, w, count(*) AS n
  FROM (SELECT "timestamp", unnest(string_split(data, ' ')) AS w FROM fields WHERE data_is_text) GROUP BY 1, 2),
last AS (SELECT w, arg_max(n, window_start) AS n, max(window_start) AS window_start FROM per_window GROUP BY w),
recent AS (
  SELECT w AS data_word, n AS count, window_start AS last_window_start FROM last
  UNION ALL
  SELECT word, count, NULL FROM word_count_state
  WHERE counts_table = 'recent_data_words' AND word NOT IN (SELECT w FROM last))
SELECT data_word, count FROM recent
