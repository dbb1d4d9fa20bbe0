-- The ten most frequent event words; ties go to the smaller word.
SELECT CAST(row_number() OVER (ORDER BY count DESC, event_word) AS INTEGER) AS rank, event_word, count
FROM (SELECT w AS event_word, count(*) AS count
      FROM (SELECT unnest(string_split(event, ' ')) AS w FROM stored_events WHERE event IS NOT NULL)
      GROUP BY w)
ORDER BY count DESC, event_word
LIMIT 10
