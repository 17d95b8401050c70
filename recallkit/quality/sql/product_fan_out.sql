-- Every product row with the numbers of tests and businesses that match it.
SELECT p.*, coalesce(i.n, 0) AS tests, coalesce(c.n, 0) AS businesses
FROM $graded_products p
LEFT JOIN (SELECT folded(doc_no) AS document, doc_cycl, count(*) AS n FROM recall_inspection GROUP BY ALL) i
    USING (document, doc_cycl)
LEFT JOIN (SELECT folded(doc_no) AS document, doc_cycl, count(*) AS n FROM recall_company GROUP BY ALL) c
    USING (document, doc_cycl)
