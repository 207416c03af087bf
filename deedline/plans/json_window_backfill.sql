-- Every document hit of the latest usable capture of each JSON date-window search page.
WITH u AS (
    SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
    WHERE kind = 'search_json' AND status = 200 AND octet_length(body) > 0
), latest AS (
    SELECT arg_max(capture_id, (fetched_at, capture_id)) AS capture_id FROM u GROUP BY key
), docs AS (
    SELECT u.key, try(decode(u.body)) AS txt FROM u JOIN latest USING (capture_id)
), hits AS (
    SELECT key, unnest(CAST(json_extract(CAST(txt AS JSON), '$.Data') AS JSON[])) AS h,
           generate_subscripts(CAST(json_extract(CAST(txt AS JSON), '$.Data') AS JSON[]), 1) AS pos
    FROM docs WHERE json_valid(txt)
), rows AS (
    SELECT key AS search_key,
           CAST(regexp_extract(key, ':p([0-9]+)$', 1) AS INTEGER) AS page,
           json_extract_string(h, '$.DocumentId') AS document_id,
           json_extract_string(h, '$.ClerkFileNumber') AS clerk_file_number,
           json_extract_string(h, '$.DocTypeDescription') AS doc_type,
           CAST(to_timestamp(TRY_CAST(regexp_extract(json_extract_string(h, '$.RecordDate'), '/Date\((-?[0-9]+)', 1) AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS record_date,
           pos
    FROM hits
)
SELECT search_key, document_id,
       arg_min(page, pos) AS page, arg_min(clerk_file_number, pos) AS clerk_file_number,
       arg_min(doc_type, pos) AS doc_type, arg_min(record_date, pos) AS record_date
FROM rows WHERE document_id IS NOT NULL
GROUP BY search_key, document_id
