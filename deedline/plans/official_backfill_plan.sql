-- Maplewood document ids 0..999 not yet finished or failed, with their request URLs.
WITH done AS (
    SELECT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS id
    FROM ledger_lines
    WHERE starts_with(ledger, 'maplewood_finished') OR starts_with(ledger, 'maplewood_failed')
    UNION
    SELECT key
    FROM captures
    WHERE kind = 'clerk_detail' AND county = 'maplewood' AND status = 200
      AND (contains(CAST(body AS VARCHAR), 'docDetailRow') OR contains(CAST(body AS VARCHAR), '2002-302'))
)
SELECT id AS doc_id, 'https://clerk.maplewood.example/Details/' || CAST(id AS VARCHAR) AS url
FROM range(0, 1000) t(id)
WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM done WHERE id IS NOT NULL)
