-- One Duneridge search per date window and document type (LP, AFF).
WITH w AS (
    SELECT lower(trim(c.county)) AS county,
           CAST(DATE '1921-01-01' + INTERVAL (k * 8) DAY AS DATE) AS window_start,
           CAST(DATE '1921-01-01' + INTERVAL (k * 8 + 7) DAY AS DATE) AS window_end
    FROM counties c, range(0, (DATE '2024-06-30' - DATE '1921-01-01') // 8 + 2) t(k)
    WHERE lower(trim(c.county)) = 'duneridge'
)
SELECT county, window_start, window_end, doc_type,
       strftime(window_start, '%Y-%m-%d') || ':' || strftime(window_end, '%Y-%m-%d') || ':' || doc_type AS search_key
FROM w, (VALUES ('LP'), ('AFF')) t(doc_type)
