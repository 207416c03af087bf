-- Duneridge date windows [start, start + 7], starts every 8 days from 1921-01-01 up to and
-- including the first start after 2024-06-30.
SELECT lower(trim(c.county)) AS county,
       CAST(DATE '1921-01-01' + INTERVAL (k * 8) DAY AS DATE) AS window_start,
       CAST(DATE '1921-01-01' + INTERVAL (k * 8 + 7) DAY AS DATE) AS window_end
FROM counties c, range(0, (DATE '2024-06-30' - DATE '1921-01-01') // 8 + 2) t(k)
WHERE lower(trim(c.county)) = 'duneridge'
