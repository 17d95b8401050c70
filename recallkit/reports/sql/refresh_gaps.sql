WITH loads AS (SELECT * FROM run_history WHERE process_name = 'ETL 프로세스' AND created_at IS NOT NULL),
waits AS (
    SELECT lag(created_at) OVER (ORDER BY created_at) AS gap_start, created_at AS gap_end
    FROM (SELECT DISTINCT created_at FROM loads WHERE status = '성공')
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM loads
        WHERE status = '실패' AND created_at > gap_start AND created_at < gap_end) AS failed_runs
FROM waits
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 7200000000
