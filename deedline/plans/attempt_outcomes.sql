-- Per work key: attempts, first successful attempt within 3, its earliest capture, or a dead letter.
WITH c AS (
    SELECT DISTINCT capture_id, kind, key, attempt, fetched_at,
           status = 200 AND coalesce(octet_length(body), 0) > 0 AS ok
    FROM captures
), agg AS (
    SELECT kind, key, count(*) AS attempts,
           min(attempt) FILTER (WHERE ok AND attempt <= 3) AS first_ok
    FROM c GROUP BY kind, key
)
SELECT a.kind, a.key, a.attempts, a.first_ok,
       (SELECT arg_min(c.capture_id, (c.fetched_at, c.capture_id)) FROM c
         WHERE c.kind = a.kind AND c.key = a.key AND c.ok AND c.attempt = a.first_ok) AS ok_capture_id,
       a.first_ok IS NULL AS dead_letter
FROM agg a
