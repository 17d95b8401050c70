-- The company rows that have a ten-digit registration number.
SELECT *, regexp_replace(bzenty_brno, '[^0-9]', '', 'g') AS business_no, folded(doc_no) AS document
FROM recall_company
WHERE length(business_no) = 10
