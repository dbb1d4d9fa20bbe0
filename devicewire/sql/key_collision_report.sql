-- Event keys carried by two or more messages, their variants and whether they are stored.
-- with decoded_messages
SELECT f.coreid, f.published_at, count(*) AS messages, count(DISTINCT (f.data, f.event, f.ttl)) AS variants,
       bool_or(s.coreid IS NOT NULL) AS in_stored
FROM fields f LEFT JOIN stored_events s ON f.coreid = s.coreid AND f.published_at = s.published_at
WHERE f.coreid IS NOT NULL AND f.published_at IS NOT NULL
GROUP BY f.coreid, f.published_at HAVING count(*) >= 2
