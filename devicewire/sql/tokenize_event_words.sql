-- Every stored event name split at single spaces, with 0-based positions.
SELECT coreid, published_at, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT coreid, published_at, string_split(event, ' ') AS w FROM stored_events WHERE event IS NOT NULL)
