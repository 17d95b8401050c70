SELECT 'missing' AS scenario, 'risk_analysis' AS table_name, 'rebuilt' AS action, count(*) AS row_count
FROM $risk_analysis
UNION ALL SELECT 'missing', 'training_dataset', 'created', 0
UNION ALL SELECT 'stale', 'risk_analysis', 'kept', count(*) FROM $prior_risk_analysis
UNION ALL SELECT 'stale', 'training_dataset', 'kept', count(*) FROM $prior_training_examples
