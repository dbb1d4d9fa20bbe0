-- Validated flat messages of the feed.
-- with validated_feed
SELECT seq, coreid, published_at, data, event, ttl FROM v WHERE reject_reason IS NULL
