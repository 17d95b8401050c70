SELECT 1 AS run_no, * FROM $prior_training_examples
UNION ALL
SELECT 2, * FROM $training_examples
