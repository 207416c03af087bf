-- Base64 PDFs of usable pdf_json responses: object key, size and SHA-256 of the bytes.
WITH j AS (
    SELECT DISTINCT capture_id, county, key, try(decode(body)) AS txt FROM captures
    WHERE kind = 'pdf_json' AND status = 200 AND body IS NOT NULL
), d AS (
    SELECT capture_id, county, key, try(from_base64(json_extract_string(CAST(txt AS JSON), '$.d'))) AS content
    FROM j WHERE json_valid(txt)
)
SELECT capture_id,
       county || '/' || split_part(key, ':', 1) || '/' || split_part(key, ':', 1) || '-' || split_part(key, ':', 2) || '.pdf' AS object_key,
       CAST(octet_length(content) AS BIGINT) AS size,
       sha256(content) AS sha256
FROM d WHERE content IS NOT NULL
