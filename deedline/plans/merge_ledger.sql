-- Maplewood's finished ledger entries plus the clerk document ids its captures finished.
SELECT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS entry
FROM ledger_lines
WHERE starts_with(ledger, 'maplewood_finished') AND regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''
UNION
SELECT key
FROM captures
WHERE kind = 'clerk_detail' AND county = 'maplewood' AND status = 200
  AND (contains(CAST(body AS VARCHAR), 'docDetailRow') OR contains(CAST(body AS VARCHAR), '2002-302'))
