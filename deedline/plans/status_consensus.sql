-- Per county: each worker's latest status (greatest logged_at, then seq), counts by status,
-- and the status all workers share ('' when they differ).
WITH clean AS (
    SELECT DISTINCT county, worker, seq, lower(trim(status)) AS status, logged_at FROM worker_log
), latest AS (
    SELECT county, worker, arg_max(status, (logged_at, seq)) AS status FROM clean GROUP BY county, worker
), per AS (
    SELECT county,
           count(*) AS workers,
           count(*) FILTER (WHERE status = 'ok') AS n_ok,
           count(*) FILTER (WHERE status = 'none') AS n_none,
           count(*) FILTER (WHERE status = 'error') AS n_error,
           count(*) FILTER (WHERE status = 'active') AS n_active,
           CASE WHEN count(DISTINCT status) = 1 THEN min(status) ELSE '' END AS common
    FROM latest GROUP BY county
)
SELECT *, common = 'none' AS exhausted FROM per
