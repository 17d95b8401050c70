WITH failures AS (
    SELECT *, epoch_us(created_at)
              - lag(epoch_us(created_at)) OVER (PARTITION BY process_name ORDER BY created_at, id) AS pause
    FROM run_history
    WHERE status = '실패' AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 7200000000) OVER (PARTITION BY process_name ORDER BY created_at, id) AS burst
    FROM failures
)
SELECT process_name, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS failures
FROM numbered
GROUP BY process_name, burst
