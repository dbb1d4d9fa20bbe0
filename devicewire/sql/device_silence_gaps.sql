-- Consecutive publish times of a device more than an hour apart.
WITH t AS (SELECT coreid, strptime(published_at, '%Y-%m-%d %H:%M:%S.%f') AS t FROM stored_events),
p AS (SELECT coreid, lag(t) OVER (PARTITION BY coreid ORDER BY t) AS gap_start, t AS gap_end FROM t)
SELECT coreid, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 3600
