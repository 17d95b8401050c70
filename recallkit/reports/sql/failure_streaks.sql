WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY process_name ORDER BY created_at, id) AS n,
           row_number() OVER (PARTITION BY process_name, status ORDER BY created_at, id) AS n_alike
    FROM run_history
    WHERE process_name IS NOT NULL AND created_at IS NOT NULL AND status IN ('성공', '실패')
), streaks AS (
    SELECT process_name, arg_min(id, n) AS first_id, min(created_at) AS started_at, count(*) AS failures,
           max(n) AS last_n
    FROM runs
    WHERE status = '실패'
    GROUP BY process_name, n - n_alike
)
SELECT s.* EXCLUDE (last_n), r.created_at AS recovered_at,
       (epoch_us(r.created_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM streaks s LEFT JOIN runs r ON r.process_name = s.process_name AND r.n = s.last_n + 1
