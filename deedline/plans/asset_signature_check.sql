-- Outcome of every captured file: stored (signature matches), rejected, no_file or pending.
SELECT DISTINCT capture_id, kind, key,
       CASE
           WHEN status = 200 AND octet_length(body) > 0
                AND starts_with(hex(body), CASE WHEN kind = 'document_pdf' THEN '25504446' ELSE 'FFD8FF' END)
               THEN 'stored'
           WHEN status = 200 AND octet_length(body) > 0 THEN 'rejected'
           WHEN status = 200 OR status = 404 THEN 'no_file'
           ELSE 'pending'
       END AS outcome
FROM captures
WHERE kind IN ('document_pdf', 'page_image')
