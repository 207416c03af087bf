-- Distinct manifest image URLs not in the asset ledger, each with a unique file name, cut
-- into 20 contiguous batches in URL order (sizes differ by at most one, larger first).
WITH urls AS (
    SELECT DISTINCT regexp_replace(image_url, '^\s+|\s+$', '', 'g') AS image_url FROM asset_rows
), done AS (
    SELECT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS entry FROM ledger_lines WHERE starts_with(ledger, 'assets_')
), todo AS (
    SELECT image_url FROM urls
    WHERE image_url <> '' AND image_url NOT IN (SELECT entry FROM done WHERE entry <> '')
), named AS (
    SELECT image_url,
           CASE WHEN regexp_matches(image_url, '(?i)img=')
                THEN regexp_extract(regexp_extract(image_url, '(?i)img=([^&]*)', 1), '([^/]*)$', 1)
                ELSE regexp_extract(regexp_replace(image_url, '[?#].*$', ''), '([^/]*)$', 1)
           END AS name
    FROM todo
), checked AS (
    SELECT image_url,
           CASE WHEN lower(name) LIKE '%.jpg' THEN name ELSE sha256(image_url) || '.jpg' END AS name
    FROM named
)
SELECT image_url,
       CASE WHEN image_url = min(image_url) OVER (PARTITION BY name) THEN name ELSE sha256(image_url) || '.jpg' END AS file_name,
       CAST(ntile(20) OVER (ORDER BY image_url) AS INTEGER) AS batch
FROM checked
