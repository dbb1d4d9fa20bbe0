-- Running all-time event-word counts over every topic record.
-- with decoded_messages
SELECT w AS event_word, count(*) AS count
FROM (SELECT unnest(string_split(event, ' ')) AS w FROM fields WHERE event_is_text) GROUP BY w
