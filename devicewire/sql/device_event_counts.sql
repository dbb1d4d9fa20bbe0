-- Per device: events, distinct event names, first and last publish time.
SELECT coreid, count(*) AS events, count(DISTINCT event) AS event_names,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM stored_events GROUP BY coreid
