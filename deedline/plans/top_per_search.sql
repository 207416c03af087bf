-- First 50 hits of every JSON search (from:to:type) ordered by record time, document id
-- and capture; a document keeps its first hit.
WITH pages AS (
    SELECT DISTINCT capture_id, key, try(decode(body)) AS txt FROM captures
    WHERE kind = 'search_json' AND status = 200 AND body IS NOT NULL
), hits AS (
    SELECT regexp_extract(key, '^([^:]*:[^:]*:[^:]*)', 1) AS search, capture_id,
           unnest(CAST(json_extract(CAST(txt AS JSON), '$.Data') AS JSON[])) AS h
    FROM pages WHERE json_valid(txt)
), rows AS (
    SELECT search, capture_id, json_extract_string(h, '$.DocumentId') AS document_id,
           TRY_CAST(regexp_extract(json_extract_string(h, '$.RecordDate'), '/Date\((-?[0-9]+)', 1) AS BIGINT) AS record_ms
    FROM hits
), firsts AS (
    SELECT search, document_id, record_ms,
           row_number() OVER (PARTITION BY search, document_id ORDER BY record_ms NULLS LAST, document_id, capture_id) AS k,
           capture_id
    FROM rows WHERE document_id IS NOT NULL
), ranked AS (
    SELECT search, document_id, record_ms,
           CAST(row_number() OVER (PARTITION BY search ORDER BY record_ms NULLS LAST, document_id, capture_id) AS INTEGER) AS rank
    FROM firsts WHERE k = 1
)
SELECT search, rank, document_id, record_ms FROM ranked WHERE rank BETWEEN 1 AND 50
