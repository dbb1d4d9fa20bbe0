-- The first message of every event key by (timestamp, partition, offset).
-- with decoded_messages
SELECT "partition", "offset", coreid, published_at, data, event, ttl FROM fields
WHERE coreid IS NOT NULL AND published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coreid, published_at ORDER BY "timestamp", "partition", "offset") = 1
