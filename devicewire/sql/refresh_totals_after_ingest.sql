-- Both all-time word tables recounted from the event table after the ingest.
-- with decoded_messages
, latest AS (
  SELECT coreid, published_at, data, event, ttl FROM fields
  WHERE coreid IS NOT NULL AND published_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coreid, published_at ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
events AS (
  SELECT * FROM latest
  UNION ALL
  SELECT s.* FROM stored_events s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.coreid = s.coreid AND l.published_at = s.published_at))
, fresh AS (
  SELECT counts_table, w AS word, count(*) AS count
  FROM (SELECT 'total_event_words' AS counts_table, unnest(string_split(event, ' ')) AS w FROM events WHERE event IS NOT NULL
        UNION ALL
        SELECT 'total_data_words', unnest(string_split(data, ' ')) FROM events WHERE data IS NOT NULL)
  GROUP BY 1, 2),
prior AS (
  SELECT counts_table, word, count FROM word_count_state WHERE counts_table IN ('total_event_words', 'total_data_words'))
SELECT counts_table, word, count FROM fresh
UNION ALL
SELECT p.* FROM prior p WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.counts_table = p.counts_table AND f.word = p.word)
