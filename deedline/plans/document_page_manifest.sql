-- One work item per page (from 0) of each document's latest detail with an integer PageCount.
WITH d AS (
    SELECT DISTINCT capture_id, key, fetched_at, try(decode(body)) AS txt FROM captures
    WHERE kind = 'detail_json' AND status = 200 AND body IS NOT NULL
), typed AS (
    SELECT *, TRY_CAST(json_extract(CAST(txt AS JSON), '$.PageCount') AS INTEGER) AS n,
           json_type(CAST(txt AS JSON), '$.PageCount') AS t
    FROM d WHERE json_valid(txt)
), latest AS (
    SELECT key, arg_max(n, (fetched_at, capture_id)) AS n FROM typed WHERE t IN ('UBIGINT', 'BIGINT') GROUP BY key
)
SELECT key AS document_id, CAST(page AS INTEGER) AS page, key || ':' || CAST(page AS VARCHAR) AS page_key
FROM latest, range(0, n) t(page)
WHERE n > 0
