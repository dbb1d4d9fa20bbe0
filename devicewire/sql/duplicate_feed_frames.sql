-- Feed events captured more than once.
SELECT seq, count(*) AS copies FROM feed_events GROUP BY seq HAVING count(*) > 1
