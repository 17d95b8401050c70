SELECT *, if(violations > 0, 'warning', 'info') AS severity
FROM (
    SELECT 'process_name' AS column_name, count(process_name) AS checked_rows,
           count(*) FILTER (folded(process_name) NOT IN ('etl 프로세스', '데이터 검증')) AS violations
    FROM run_history
    UNION ALL
    SELECT 'status', count(status), count(*) FILTER (folded(status) NOT IN ('성공', '실패')) FROM run_history
)
