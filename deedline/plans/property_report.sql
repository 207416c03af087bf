-- One row per roll parcel: latest usable appraisal and tax captures, point, capture count.
WITH parcels AS (
    SELECT replace(regexp_replace(parcel_id, '^\s+|\s+$', '', 'g'), '-', '') AS parcel_id,
           TRY_CAST(substr(roll_file, 4, 2) AS INTEGER) AS code
    FROM roll_rows
), named AS (
    SELECT p.parcel_id, min(c.county) AS county
    FROM parcels p LEFT JOIN counties c ON c.county_code = p.code
    WHERE p.parcel_id IS NOT NULL AND p.parcel_id <> ''
    GROUP BY p.parcel_id
), usable AS (
    SELECT DISTINCT capture_id, kind, key, fetched_at FROM captures WHERE status = 200 AND octet_length(body) > 0
), appraisal AS (
    SELECT key, arg_max(capture_id, (fetched_at, capture_id)) AS id FROM usable WHERE kind = 'parcel_page' GROUP BY key
), tax AS (
    SELECT key, arg_max(capture_id, (fetched_at, capture_id)) AS id FROM usable WHERE kind = 'tax_detail' GROUP BY key
), pts AS (
    SELECT DISTINCT parcel_id FROM parcel_points WHERE lat IS NOT NULL AND lon IS NOT NULL
), counts AS (
    SELECT key, count(DISTINCT capture_id) AS n FROM captures GROUP BY key
)
SELECT n.parcel_id, n.county, a.id AS appraisal_capture_id, t.id AS tax_capture_id,
       p.parcel_id IS NOT NULL AS has_point, coalesce(c.n, 0) AS capture_count
FROM named n
LEFT JOIN appraisal a ON a.key = n.parcel_id
LEFT JOIN tax t ON t.key = n.parcel_id
LEFT JOIN pts p ON p.parcel_id = n.parcel_id
LEFT JOIN counts c ON c.key = n.parcel_id
