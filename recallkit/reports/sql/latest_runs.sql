SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC))::INTEGER AS position, *
FROM run_history
QUALIFY position <= 10
