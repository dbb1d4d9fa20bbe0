-- All four word-count tables after the accepted feed rows went through the whole system.
-- with validated_feed
, accepted AS (SELECT * FROM v WHERE reject_reason IS NULL),
latest AS (
  SELECT coreid, published_at, data, event, ttl FROM accepted
  QUALIFY row_number() OVER (PARTITION BY coreid, published_at ORDER BY seq DESC) = 1),
events AS (
  SELECT * FROM latest
  UNION ALL
  SELECT s.* FROM stored_events s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.coreid = s.coreid AND l.published_at = s.published_at)),
arrived AS (
  SELECT 'recent_event_words' AS counts_table, floor(epoch_us(received_at) / 20000000) AS slot, unnest(string_split(event, ' ')) AS word FROM accepted
  UNION ALL
  SELECT 'recent_data_words', floor(epoch_us(received_at) / 20000000), unnest(string_split(data, ' ')) FROM accepted),
recent AS (
  SELECT counts_table, word, arg_max(n, slot) AS count
  FROM (SELECT counts_table, slot, word, count(*) AS n FROM arrived GROUP BY ALL) GROUP BY ALL),
total AS (
  SELECT counts_table, word, count(*) AS count FROM (
    SELECT 'total_event_words' AS counts_table, unnest(string_split(event, ' ')) AS word FROM events
    UNION ALL
    SELECT 'total_data_words', unnest(string_split(data, ' ')) FROM events) GROUP BY ALL),
fresh AS (SELECT * FROM recent UNION ALL SELECT * FROM total)
SELECT * FROM fresh
UNION ALL
SELECT s.counts_table, s.word, s.count FROM word_count_state s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.counts_table = s.counts_table AND f.word = s.word)
