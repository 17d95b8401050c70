WITH counted AS (
    SELECT 'product' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM recall_product) ON COLUMNS(*))
    UNION ALL SELECT 'inspection', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM recall_inspection) ON COLUMNS(*))
    UNION ALL SELECT 'company', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM recall_company) ON COLUMNS(*))
)
SELECT counted.table_name, ordinal_position AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'timestamp_ntz' END AS data_type,
       0::BIGINT AS values_when_cloned, value AS values_when_filled
FROM counted
JOIN information_schema.columns AS declared
  ON declared.table_name = 'recall_' || counted.table_name AND column_name = name
