SELECT id, process_name, status, if(status = '성공', 'status-success', 'status-error') AS status_class,
       strftime(created_at AT TIME ZONE 'Asia/Seoul', '%Y-%m-%d %H:%M:%S') AS local_time
FROM run_history
