-- Rows per ttl value, null as one group.
SELECT ttl, count(*) AS rows FROM stored_events GROUP BY ttl
