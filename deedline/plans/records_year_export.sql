-- The record store in long form: one row per record and field of its map.
SELECT filename, "year", unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value
FROM stored_records
