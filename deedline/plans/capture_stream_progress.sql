-- Captures, usable pages and body bytes per county and hour of fetch time.
WITH c AS (
    SELECT DISTINCT capture_id, county, fetched_at, status, body FROM captures
)
SELECT county, date_trunc('hour', fetched_at) AS window_start,
       count(*) AS captures,
       count(*) FILTER (WHERE status = 200 AND octet_length(body) > 0) AS usable,
       CAST(sum(coalesce(octet_length(body), 0)) AS BIGINT) AS bytes
FROM c GROUP BY county, date_trunc('hour', fetched_at)
