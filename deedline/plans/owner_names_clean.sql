-- Roll owner names trimmed, white space runs collapsed, '&nbsp' removed, null as ''.
SELECT roll_file,
       line_no,
       coalesce(
           regexp_replace(
               regexp_replace(replace(owner_name, '&nbsp', ''), '[\s\x{00A0}]+', ' ', 'g'),
               '^ | $', '', 'g'),
           '') AS owner
FROM roll_rows
