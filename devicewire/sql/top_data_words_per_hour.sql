-- The five most frequent non-empty data words per hour of publish time.
WITH w AS (
  SELECT date_trunc('hour', strptime(published_at, '%Y-%m-%d %H:%M:%S.%f')) AS hour,
         unnest(string_split(data, ' ')) AS data_word
  FROM stored_events WHERE data IS NOT NULL),
c AS (SELECT hour, data_word, count(*) AS count FROM w WHERE data_word <> '' GROUP BY 1, 2)
SELECT hour, CAST(rank AS INTEGER) AS rank, data_word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, data_word) AS rank FROM c)
WHERE rank <= 5
