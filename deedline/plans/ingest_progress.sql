-- Attempts, hits, stored files and distinct keys per county, kind and fetch day.
WITH c AS (
    SELECT DISTINCT capture_id, county, kind, key, CAST(fetched_at AS DATE) AS day,
           status = 200 AND coalesce(octet_length(body), 0) > 0 AS hit,
           starts_with(hex(body), '25504446') OR starts_with(hex(body), 'FFD8FF') AS sig
    FROM captures
)
SELECT county, kind, day,
       count(*) AS attempts,
       count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit AND sig) AS files,
       count(DISTINCT key) AS distinct_keys
FROM c GROUP BY county, kind, day
