-- Event-word counts of the stored table against counts over every topic message.
-- with decoded_messages
, streamed AS (
  SELECT w AS event_word, count(*) AS n FROM (SELECT unnest(string_split(event, ' ')) AS w FROM fields WHERE event_is_text) GROUP BY w),
stored AS (
  SELECT w AS event_word, count(*) AS n FROM (SELECT unnest(string_split(event, ' ')) AS w FROM stored_events WHERE event IS NOT NULL) GROUP BY w)
SELECT coalesce(s.event_word, t.event_word) AS event_word, coalesce(s.n, 0) AS stored_count, coalesce(t.n, 0) AS streamed_count,
       coalesce(t.n, 0) - coalesce(s.n, 0) AS difference
FROM stored s FULL OUTER JOIN streamed t ON s.event_word = t.event_word
