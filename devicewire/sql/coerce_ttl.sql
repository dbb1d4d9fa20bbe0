-- Each feed row's ttl by the feed rule, for bodies with a non-null ttl.
-- with validated_feed
SELECT seq, ttl_value AS ttl FROM n WHERE is_obj AND kt IS NOT NULL AND kt <> 'NULL'
