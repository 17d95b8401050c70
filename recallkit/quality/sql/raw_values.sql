-- Every value of the three raw tables as text. A last row per column, with `present` false, stands for the column.
WITH product AS (
    SELECT true AS present, COLUMNS(*)::VARCHAR FROM recall_product UNION ALL BY NAME SELECT false AS present
),
inspection AS (
    SELECT true AS present, COLUMNS(*)::VARCHAR FROM recall_inspection UNION ALL BY NAME SELECT false AS present
),
company AS (SELECT true AS present, COLUMNS(*)::VARCHAR FROM recall_company UNION ALL BY NAME SELECT false AS present)
SELECT 'product' AS table_name, * FROM product UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (present)))
UNION ALL
SELECT 'inspection', * FROM inspection UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (present)))
UNION ALL
SELECT 'company', * FROM company UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (present)))
