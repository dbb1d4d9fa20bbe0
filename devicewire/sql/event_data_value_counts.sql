-- Rows per (event, data) pair, nulls as their own values.
SELECT event, data, count(*) AS rows FROM stored_events GROUP BY event, data
