SELECT 'run_history' AS table_name, 'kept' AS action,
       'id, process_name, status, error_message, created_at' AS column_names, count(*) AS row_count
FROM run_history
UNION ALL SELECT 'training_dataset', 'created', 'id, input_data, output_text, created_at, updated_at', 0
