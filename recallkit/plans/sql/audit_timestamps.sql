SELECT *, (SELECT max(created_at) FROM run_history) AS created_at,
       (SELECT max(created_at) FROM run_history) AS updated_at
FROM $training_examples
