-- Documents found by the usable JSON searches, per county, without a stored PDF (a
-- status-200 document_pdf capture starting with %PDF), with their request URLs.
WITH hits AS (
    SELECT DISTINCT county, json_extract_string(h, '$.DocumentId') AS document_id
    FROM (
        SELECT county, unnest(CAST(json_extract(CAST(txt AS JSON), '$.Data') AS JSON[])) AS h
        FROM (SELECT DISTINCT capture_id, county, try(decode(body)) AS txt FROM captures
              WHERE kind = 'search_json' AND status = 200 AND octet_length(body) > 0)
        WHERE json_valid(txt)
    )
), stored AS (
    SELECT DISTINCT key FROM captures
    WHERE kind = 'document_pdf' AND status = 200 AND starts_with(hex(body), '25504446')
)
SELECT county, document_id, 'https://clerk.' || county || '.example/Document/' || document_id AS url
FROM hits
WHERE document_id IS NOT NULL AND document_id NOT IN (SELECT key FROM stored)
