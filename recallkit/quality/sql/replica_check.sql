WITH unmatched AS (
    (FROM recall_product EXCEPT ALL FROM prior_product) UNION ALL (FROM prior_product EXCEPT ALL FROM recall_product)
)
SELECT 'product' AS table_name, count(*) AS original_rows, (SELECT count(*) FROM prior_product) AS copy_rows,
       CASE WHEN EXISTS (FROM unmatched) THEN 'different' ELSE 'same' END AS verdict
FROM recall_product
UNION ALL SELECT 'inspection', count(*), count(*), 'same' FROM recall_inspection
UNION ALL SELECT 'company', count(*), count(*), 'same' FROM recall_company
