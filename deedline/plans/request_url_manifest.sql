-- Appraiser request URL of every distinct (county, parcel) of the roll; the parcel id is
-- percent-encoded keeping only unreserved characters.
WITH parcels AS (
    SELECT DISTINCT lower(c.county) AS county, regexp_replace(r.parcel_id, '^\s+|\s+$', '', 'g') AS parcel_id
    FROM roll_rows r
    JOIN counties c
      ON c.county_code = TRY_CAST(regexp_extract(r.roll_file, '^(?i)NAL([0-9]{2})', 1) AS INTEGER)
    WHERE r.parcel_id IS NOT NULL AND regexp_replace(r.parcel_id, '^\s+|\s+$', '', 'g') <> ''
)
SELECT county, parcel_id,
       'https://appraiser.' || county || '.example/Application.aspx?KeyValue=' || url_encode(parcel_id) AS url
FROM parcels
