-- Records of usable clerk detail pages (last Instrument, Record Date and Doc Type rows),
-- earliest capture per file name, whose file name is not yet in the store.
WITH p AS (
    SELECT DISTINCT capture_id, key, county, fetched_at, coalesce(try(decode(body)), CAST(body AS VARCHAR)) AS html  -- Latin-1 bodies keep their non-ASCII bytes as \xNN escapes
    FROM captures
    WHERE kind = 'clerk_detail' AND status = 200 AND octet_length(body) > 0
), v AS (
    SELECT capture_id, county, fetched_at,
           regexp_replace(list_last(regexp_extract_all(html, 'detailLabel[^>]*>Instrument #:</div><div[^>]*>([^<]*)<', 1)),
                          '^(?:[\s\x{00A0}]|\\x0[9AD]|\\xA0)+|(?:[\s\x{00A0}]|\\x0[9AD]|\\xA0)+$', '', 'g') AS instrument,
           regexp_replace(list_last(regexp_extract_all(html, 'detailLabel[^>]*>Record Date:</div><div[^>]*>([^<]*)<', 1)),
                          '^(?:[\s\x{00A0}]|\\x0[9AD]|\\xA0)+|(?:[\s\x{00A0}]|\\x0[9AD]|\\xA0)+$', '', 'g') AS date_text,
           regexp_replace(list_last(regexp_extract_all(html, 'detailLabel[^>]*>Doc Type:</div><div[^>]*>([^<]*)<', 1)),
                          '^(?:[\s\x{00A0}]|\\x0[9AD]|\\xA0)+|(?:[\s\x{00A0}]|\\x0[9AD]|\\xA0)+$', '', 'g') AS doc_type
    FROM p WHERE contains(html, 'docDetailRow')
), r AS (
    SELECT *, CAST(coalesce(try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_text, '%m/%d/%Y')) AS TIMESTAMP) AS record_date
    FROM v
), recs AS (
    SELECT *, CAST(year(record_date) AS INTEGER) AS "year",
           CAST(year(record_date) AS VARCHAR) || '-' || instrument || '.pdf' AS filename
    FROM r WHERE instrument <> '' AND record_date IS NOT NULL
), first AS (
    SELECT filename, arg_min(capture_id, (fetched_at, capture_id)) AS capture_id FROM recs GROUP BY filename
)
SELECT r.filename, r.county, r.instrument, r."year", r.record_date, r.doc_type, r.capture_id
FROM first f JOIN recs r USING (capture_id)
WHERE r.filename NOT IN (SELECT filename FROM stored_records)
