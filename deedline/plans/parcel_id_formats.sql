-- Display forms of every distinct 13-digit roll parcel id.
WITH ids AS (
    SELECT DISTINCT replace(regexp_replace(parcel_id, '^\s+|\s+$', '', 'g'), '-', '') AS digits
    FROM roll_rows
    WHERE parcel_id IS NOT NULL
), good AS (
    SELECT digits,
           substr(digits, 1, 2) || '-' || substr(digits, 3, 4) || '-' || substr(digits, 7, 3) || '-' || substr(digits, 10, 4) AS dashed
    FROM ids
    WHERE regexp_full_match(digits, '[0-9]{13}')
)
SELECT digits,
       dashed,
       '#' || replace(dashed, '-', ' ') AS label,
       replace(dashed, '-', '_') AS underscored,
       substr(dashed, 1, 2) || '-' || substr(dashed, 4, 4) || '-' || substr(dashed, 9, 3) AS "group"
FROM good
