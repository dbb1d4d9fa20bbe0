-- Every non-empty feed row with its reject reason, null when accepted.
-- with validated_feed
SELECT seq, reject_reason FROM v
