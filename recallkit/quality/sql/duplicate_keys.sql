SELECT min(a.doc_no) AS doc_no, doc_cycl, count(*) AS row_count
FROM $risk_analysis a
GROUP BY folded(a.doc_no), doc_cycl
HAVING row_count > 1
