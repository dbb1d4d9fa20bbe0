-- Feed rows per validation outcome.
-- with validated_feed
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS rows FROM v GROUP BY 1
UNION ALL
SELECT 'skipped_empty', count(*) FROM feed_events WHERE length(body) = 0 HAVING count(*) > 0
