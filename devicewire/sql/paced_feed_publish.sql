-- What each batch of 1,000 accepted events takes of the feed, in capture order.
-- with validated_feed
, every AS (
  SELECT seq, (reject_reason IS NULL)::BIGINT AS accepted, (reject_reason IS NOT NULL)::BIGINT AS rejected, 0 AS skipped FROM v
  UNION ALL
  SELECT seq, 0, 0, 1 FROM feed_events WHERE length(body) = 0),
paced AS (
  SELECT *, sum(accepted) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - accepted AS before FROM every)
SELECT (before // 1000 + 1)::BIGINT AS batch, sum(accepted)::BIGINT AS accepted, sum(rejected)::BIGINT AS rejected,
  sum(skipped)::BIGINT AS skipped, min(seq) AS first_seq, max(seq) AS last_seq
FROM paced GROUP BY 1
