-- Rows and distinct devices per event name, null as one group.
SELECT event, count(*) AS rows, count(DISTINCT coreid) AS devices FROM stored_events GROUP BY event
