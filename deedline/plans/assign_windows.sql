-- Every search window [start, start + 7] (starts every 8 days from 1921-01-01, up to the
-- first start after 2024-06-30) that contains each record's date.
WITH w AS (
    SELECT CAST(DATE '1921-01-01' + INTERVAL (k * 8) DAY AS DATE) AS window_start
    FROM range(0, (DATE '2024-06-30' - DATE '1921-01-01') // 8 + 2) t(k)
)
SELECT r.filename, w.window_start
FROM stored_records r
JOIN w ON CAST(r.record_date AS DATE) BETWEEN w.window_start AND w.window_start + 7
