-- Topic records delivered more than once.
SELECT "partition", "offset", count(*) AS copies FROM topic_messages
GROUP BY 1, 2 HAVING count(*) > 1
