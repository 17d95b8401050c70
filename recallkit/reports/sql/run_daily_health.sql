SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS run_date, process_name, count(*) AS runs,
       count(*) FILTER (status = '성공') AS successes, count(*) FILTER (status = '실패') AS failures,
       failures / nullif(successes + failures, 0) AS failure_rate,
       first(error_message ORDER BY created_at DESC, id DESC) FILTER (status = '실패') AS last_error
FROM run_history
GROUP BY run_date, process_name
