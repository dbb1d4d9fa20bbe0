-- All-time data-word counts of the stored table, upserted into the prior totals.
WITH fresh AS (
  SELECT w AS data_word, count(*) AS count
  FROM (SELECT unnest(string_split(data, ' ')) AS w FROM stored_events WHERE data IS NOT NULL)
  GROUP BY w),
prior AS (
  SELECT word AS data_word, count FROM word_count_state WHERE counts_table = 'total_data_words')
SELECT data_word, count FROM fresh
UNION ALL
SELECT p.data_word, p.count FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.data_word = p.data_word)
