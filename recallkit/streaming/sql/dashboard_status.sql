SELECT *, if(status = '성공', 'status-success', 'status-error') AS status_class FROM $latest_runs
