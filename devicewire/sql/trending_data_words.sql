-- The ten data words of each arrival hour whose share of all words rose most over the hours before.
-- with decoded_messages
, w AS (
  SELECT date_trunc('hour', "timestamp") AS hour, unnest(string_split(data, ' ')) AS data_word FROM fields WHERE data_is_text),
c AS (SELECT hour, data_word, count(*) AS count FROM w WHERE data_word <> '' GROUP BY 1, 2),
h AS (
  SELECT hour, n, sum(n) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM (SELECT hour, sum(count) AS n FROM c GROUP BY 1)),
s AS (
  SELECT c.*, h.n, h.earlier,
    coalesce(sum(count) OVER (PARTITION BY data_word ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM c JOIN h USING (hour))
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY count * earlier - before * n DESC, data_word)::INTEGER AS rank,
  data_word, count, count / n AS share, before / earlier AS earlier_share
FROM s WHERE count * earlier > before * n
QUALIFY rank <= 10
