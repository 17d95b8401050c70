WITH notices AS (
    SELECT document, doc_cycl, min(doc_no) AS doc_no, arg_min(risk_grade, level) AS risk_grade, count(*) AS product_rows
    FROM $graded_products
    WHERE document IS NOT NULL AND doc_cycl IS NOT NULL
    GROUP BY ALL
), tests AS (
    SELECT folded(doc_no) AS document, doc_cycl, count(*) AS n,
           list_sort(list_distinct(list(icpt_insp_artcl_cn))) AS names
    FROM recall_inspection
    GROUP BY ALL
), businesses AS (
    SELECT folded(doc_no) AS document, doc_cycl, count(*) AS n, list_sort(list_distinct(list(bzenty_nm))) AS names
    FROM recall_company
    GROUP BY ALL
)
SELECT doc_no, doc_cycl, risk_grade, product_rows,
       coalesce(t.n, 0) AS inspection_rows, coalesce(b.n, 0) AS company_rows,
       coalesce(t.names, []) AS test_items, coalesce(b.names, []) AS company_names
FROM notices
LEFT JOIN tests t USING (document, doc_cycl)
LEFT JOIN businesses b USING (document, doc_cycl)
