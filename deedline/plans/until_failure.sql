-- Rows of each worker's scan (seq order, ties by logged_at) before the 11th failure in a row.
WITH flagged AS (
    SELECT DISTINCT *, lower(trim(status)) = 'ok' AS ok FROM worker_log
), streaks AS (
    SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (
        PARTITION BY county, worker ORDER BY seq, logged_at ROWS UNBOUNDED PRECEDING) AS streak
    FROM flagged
), runs AS (
    SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (
        PARTITION BY county, worker, streak ORDER BY seq, logged_at ROWS UNBOUNDED PRECEDING) AS fails
    FROM streaks
), stopped AS (
    SELECT *, max(CASE WHEN fails > 10 THEN 1 ELSE 0 END) OVER (
        PARTITION BY county, worker ORDER BY seq, logged_at ROWS UNBOUNDED PRECEDING) AS stop
    FROM runs
)
SELECT county, worker, seq, status FROM stopped WHERE stop = 0
