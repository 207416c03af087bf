-- Per folio: the latest usable tax detail capture, its combined amount and how many
-- distinct usable tax detail captures the folio has.
WITH p AS (
    SELECT DISTINCT capture_id, key, fetched_at, CAST(body AS VARCHAR) AS html FROM captures
    WHERE kind = 'tax_detail' AND status = 200 AND octet_length(body) > 0
), latest AS (
    SELECT key, arg_max(capture_id, (fetched_at, capture_id)) AS capture_id, count(*) AS captures_seen
    FROM p GROUP BY key
)
SELECT l.key AS folio, l.capture_id, p.fetched_at,
       TRY_CAST(regexp_replace(regexp_extract(p.html, 'Combined taxes and assessments:([^<]*)', 1), '[$,\s]', '', 'g') AS DECIMAL(18, 2)) AS combined,
       l.captures_seen
FROM latest l JOIN p USING (capture_id)
