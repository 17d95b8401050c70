WITH spellings AS (
    SELECT column_name, spelling, count(*) AS spelling_rows
    FROM recall_product UNPIVOT (spelling FOR column_name IN (doc_no, prdct_nm, prdct_type_nm, plor_nm))
    GROUP BY ALL
)
SELECT column_name, spelling, min(spelling) OVER alike AS canonical, spelling_rows,
       (sum(spelling_rows) OVER alike)::BIGINT AS group_rows
FROM spellings
WINDOW alike AS (PARTITION BY column_name, folded(spelling))
