-- Both all-time word tables recounted from the stored table, tagged by table.
WITH fresh AS (
  SELECT counts_table, w AS word, count(*) AS count
  FROM (SELECT 'total_event_words' AS counts_table, unnest(string_split(event, ' ')) AS w
        FROM stored_events WHERE event IS NOT NULL
        UNION ALL
        SELECT 'total_data_words', unnest(string_split(data, ' '))
        FROM stored_events WHERE data IS NOT NULL)
  GROUP BY counts_table, w),
prior AS (
  SELECT counts_table, word, count FROM word_count_state
  WHERE counts_table IN ('total_event_words', 'total_data_words'))
SELECT counts_table, word, count FROM fresh
UNION ALL
SELECT p.counts_table, p.word, p.count FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.counts_table = p.counts_table AND f.word = p.word)
