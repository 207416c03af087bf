-- Every roll line with the county named by the two digits after NAL in its file name.
SELECT r.roll_file,
       r.line_no,
       r.parcel_id,
       CAST(regexp_extract(r.roll_file, '^(?i)NAL([0-9]{2})', 1) AS INTEGER) AS code,
       c.county
FROM roll_rows r
LEFT JOIN counties c
  ON c.county_code = TRY_CAST(regexp_extract(r.roll_file, '^(?i)NAL([0-9]{2})', 1) AS INTEGER)
