-- Rejected feed rows with the first reason that applies.
-- with validated_feed
SELECT seq, event, body, reject_reason FROM v WHERE reject_reason IS NOT NULL
