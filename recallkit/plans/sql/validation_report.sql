WITH analysis AS $risk_analysis, types AS $type_summary
SELECT 'row_count' AS check_name, table_name AS subject, CAST(NULL AS INTEGER) AS doc_cycl, 'rows' AS metric,
       row_count AS metric_value, 'info' AS severity
FROM $row_counts
UNION ALL SELECT 'type_summary', product_type, NULL, 'rows', total_rows, 'info' FROM types
UNION ALL SELECT 'type_summary', product_type, NULL, 'hazardous', hazardous_rows, 'info' FROM types
UNION ALL SELECT 'duplicate_key', doc_no, doc_cycl, 'rows', row_count, 'warning' FROM $duplicate_keys
UNION ALL SELECT 'null_count', 'product_name', NULL, 'rows', sum(product_name IS NULL)::BIGINT, 'info' FROM analysis
UNION ALL SELECT 'null_count', 'origin_country', NULL, 'rows', sum(origin_country IS NULL)::BIGINT, 'info' FROM analysis
UNION ALL SELECT 'null_count', 'product_type', NULL, 'rows', sum(product_type IS NULL)::BIGINT, 'info' FROM analysis
UNION ALL SELECT 'grade_distribution', risk_grade, NULL, 'rows', row_count, 'info' FROM $grade_distribution
UNION ALL
SELECT 'grade_domain', 'risk_grade', NULL, 'rows', count(*), if(count(*) > 0, 'warning', 'info')
FROM analysis
WHERE risk_grade NOT IN ('위험', '주의', '관심', '정상')
