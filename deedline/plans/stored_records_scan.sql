-- Stored records of one county in an inclusive range of years, without the field map.
SELECT filename, county, instrument, "year", record_date, doc_type, stored_at
FROM stored_records
WHERE county = 'maplewood' AND "year" BETWEEN 1900 AND 2100
