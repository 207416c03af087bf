-- Search hit document ids joined to their latest page count and viewer path.
WITH hits AS (
    SELECT DISTINCT json_extract_string(h, '$.DocumentId') AS document_id
    FROM (
        SELECT unnest(CAST(json_extract(CAST(txt AS JSON), '$.Data') AS JSON[])) AS h
        FROM (SELECT try(decode(body)) AS txt FROM captures WHERE kind = 'search_json' AND status = 200 AND body IS NOT NULL)
        WHERE json_valid(txt)
    )
), det AS (
    SELECT key, arg_max(TRY_CAST(json_extract(CAST(txt AS JSON), '$.PageCount') AS INTEGER), (fetched_at, capture_id)) AS page_count
    FROM (SELECT DISTINCT capture_id, key, fetched_at, try(decode(body)) AS txt FROM captures WHERE kind = 'detail_json' AND body IS NOT NULL)
    WHERE json_valid(txt) AND json_type(CAST(txt AS JSON), '$.PageCount') IN ('UBIGINT', 'BIGINT')
    GROUP BY key
), vw AS (
    SELECT key, arg_max(json_extract_string(CAST(txt AS JSON), '$.returnPath'), (fetched_at, capture_id)) AS return_path
    FROM (SELECT DISTINCT capture_id, key, fetched_at, try(decode(body)) AS txt FROM captures WHERE kind = 'viewer_json' AND body IS NOT NULL)
    WHERE json_valid(txt) AND json_extract_string(CAST(txt AS JSON), '$.returnPath') IS NOT NULL
    GROUP BY key
)
SELECT h.document_id, d.page_count, v.return_path
FROM hits h JOIN det d ON d.key = h.document_id JOIN vw v ON v.key = h.document_id
