WITH jobs AS (
    SELECT row_number() OVER (ORDER BY snapshot_id) AS k, min(uri) FILTER (outcome <> 'ok') AS failed_uri
    FROM $manifest_fetch
    GROUP BY snapshot_id
)
SELECT * FROM run_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM run_history) + k, 'ETL 프로세스', if(failed_uri IS NULL, '성공', '실패'),
       failed_uri, (SELECT max(created_at) FROM run_history) + to_hours(k)
FROM jobs
