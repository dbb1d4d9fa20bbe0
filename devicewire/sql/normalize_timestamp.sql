-- Each distinct raw publish time and its normalized text, or null when invalid.
-- with validated_feed
SELECT DISTINCT j->>'$.published_at' AS raw_published_at, published_norm AS published_at FROM n WHERE is_obj AND kp = 'VARCHAR'
