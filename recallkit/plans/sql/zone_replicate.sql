SELECT 'product' AS table_name, * FROM recall_product
UNION ALL BY NAME SELECT 'inspection' AS table_name, * FROM recall_inspection
UNION ALL BY NAME SELECT 'company' AS table_name, * FROM recall_company
