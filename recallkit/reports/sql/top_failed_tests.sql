WITH counts AS (
    SELECT trim(prdct_type_nm, ' ') AS product_type, trim(icpt_insp_artcl_cn, ' ') AS test_item,
           count(DISTINCT (document, p.doc_cycl)) AS notices
    FROM $graded_products p JOIN recall_inspection i ON folded(i.doc_no) = document AND i.doc_cycl = p.doc_cycl
    WHERE product_type <> '' AND test_item <> ''
    GROUP BY ALL
)
SELECT product_type,
       (row_number() OVER (PARTITION BY product_type ORDER BY notices DESC, test_item))::INTEGER AS position,
       test_item, notices
FROM counts
QUALIFY position <= 5
