WITH tagged AS (
    SELECT 'prior' AS side, * FROM prior_product
    UNION ALL SELECT 'current', * FROM recall_product
    UNION ALL SELECT 'added', * FROM (SELECT * FROM recall_product EXCEPT ALL SELECT * FROM prior_product)
    UNION ALL SELECT 'removed', * FROM (SELECT * FROM prior_product EXCEPT ALL SELECT * FROM recall_product)
), counted AS (
    SELECT doc_no, doc_cycl,
           count(*) FILTER (side = 'prior') AS prior_rows, count(*) FILTER (side = 'current') AS current_rows,
           count(*) FILTER (side = 'added') AS rows_added, count(*) FILTER (side = 'removed') AS rows_removed
    FROM tagged
    GROUP BY ALL
)
SELECT doc_no, doc_cycl,
       CASE WHEN prior_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       prior_rows, current_rows, rows_added, rows_removed
FROM counted
WHERE rows_added > 0 OR rows_removed > 0
