-- No criteria: every stored record.
SELECT filename, "year", instrument FROM stored_records
