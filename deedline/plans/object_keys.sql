-- county/year/filename, the year being the file name up to its first '-'.
SELECT filename, county || '/' || split_part(filename, '-', 1) || '/' || filename AS object_key
FROM stored_records
