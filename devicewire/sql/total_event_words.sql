-- All-time event-word counts of the stored table, upserted into the prior totals.
WITH fresh AS (
  SELECT w AS event_word, count(*) AS count
  FROM (SELECT unnest(string_split(event, ' ')) AS w FROM stored_events WHERE event IS NOT NULL)
  GROUP BY w),
prior AS (
  SELECT word AS event_word, count FROM word_count_state WHERE counts_table = 'total_event_words')
SELECT event_word, count FROM fresh
UNION ALL
SELECT p.event_word, p.count FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.event_word = p.event_word)
