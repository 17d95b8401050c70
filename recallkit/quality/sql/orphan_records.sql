WITH products AS $graded_products, children AS (
    SELECT 'inspection' AS table_name, doc_no, doc_cycl, folded(doc_no) AS document FROM recall_inspection
    UNION ALL SELECT 'company', doc_no, doc_cycl, folded(doc_no) FROM recall_company
), explained AS (
    SELECT table_name, doc_no, doc_cycl,
           CASE
               WHEN doc_no IS NULL OR doc_cycl IS NULL THEN 'null_key'
               WHEN EXISTS (FROM products p WHERE p.document = c.document AND p.doc_cycl = c.doc_cycl)
                   THEN 'product_rejected'
               WHEN EXISTS (FROM products p WHERE p.document = c.document) THEN 'unknown_round'
               ELSE 'unknown_document'
           END AS reason
    FROM children c
    WHERE NOT EXISTS (FROM products p WHERE complete AND p.document = c.document AND p.doc_cycl = c.doc_cycl)
)
SELECT *, count(*) AS row_count FROM explained GROUP BY ALL
