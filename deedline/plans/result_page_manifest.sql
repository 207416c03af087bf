-- Result pages 2..ceil(Total/50) of every JSON search whose latest first page has Total > 50.
WITH p1 AS (
    SELECT DISTINCT capture_id, key, fetched_at, try(decode(body)) AS txt FROM captures
    WHERE kind = 'search_json' AND status = 200 AND ends_with(key, ':p1') AND body IS NOT NULL
), typed AS (
    SELECT *, TRY_CAST(json_extract(CAST(txt AS JSON), '$.Total') AS BIGINT) AS total,
           json_type(CAST(txt AS JSON), '$.Total') AS t
    FROM p1 WHERE json_valid(txt)
), latest AS (
    SELECT key, arg_max(total, (fetched_at, capture_id)) AS total FROM typed
    WHERE t IN ('UBIGINT', 'BIGINT') GROUP BY key
)
SELECT regexp_replace(key, ':p1$', '') AS search, total, CAST(page AS INTEGER) AS page
FROM latest, range(2, CAST(ceil(total / 50.0) AS BIGINT) + 1) t(page)
WHERE total > 50
