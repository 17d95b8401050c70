WITH businesses AS $business_rows, scores AS (
    SELECT business_no, count(DISTINCT document) AS documents,
           count(DISTINCT document) FILTER (level = 1) AS danger_documents
    FROM businesses JOIN $graded_products USING (document, doc_cycl)
    GROUP BY ALL
), names AS (
    SELECT business_no, bzenty_nm AS company_name
    FROM businesses
    WHERE bzenty_nm IS NOT NULL
    GROUP BY business_no, bzenty_nm
    QUALIFY row_number() OVER (PARTITION BY business_no ORDER BY count(*) DESC, bzenty_nm) = 1
)
SELECT business_no, company_name, documents, danger_documents, rank() OVER (ORDER BY danger_documents DESC) AS risk_rank
FROM scores LEFT JOIN names USING (business_no)
