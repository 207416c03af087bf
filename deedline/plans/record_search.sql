-- Lis pendens recorded from 1900-01-01 to 2024-06-30, both days included.
SELECT filename, county, doc_type, record_date
FROM stored_records
WHERE doc_type IN ('LIS PENDENS')
  AND CAST(record_date AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2024-06-30'
