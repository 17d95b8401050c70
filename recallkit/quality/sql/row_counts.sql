SELECT 'product' AS table_name, count(*) AS row_count FROM recall_product
UNION ALL SELECT 'inspection', count(*) FROM recall_inspection
UNION ALL SELECT 'company', count(*) FROM recall_company
UNION ALL SELECT 'risk_analysis', count(*) FROM $risk_analysis
UNION ALL SELECT 'training_dataset', count(*) FROM $distinct_examples
