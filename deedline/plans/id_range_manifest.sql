-- Candidate document ids 0 <= id < 1000 of Maplewood.
SELECT lower(trim(county)) AS county, id AS doc_id
FROM counties, range(0, 1000) t(id)
WHERE lower(trim(county)) = 'maplewood'
