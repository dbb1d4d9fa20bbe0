-- The twenty devices with most rows and their share of the table.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, coreid) AS INTEGER) AS rank, coreid, rows,
       rows / (SELECT count(*) FROM stored_events) AS share
FROM (SELECT coreid, count(*) AS rows FROM stored_events GROUP BY coreid)
ORDER BY rows DESC, coreid
LIMIT 20
