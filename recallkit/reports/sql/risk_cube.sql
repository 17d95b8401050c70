WITH used AS (
    SELECT *, min(prdct_type_nm) OVER (PARTITION BY folded(prdct_type_nm)) AS product_type,
           min(plor_nm) OVER (PARTITION BY folded(plor_nm)) AS origin_country
    FROM $graded_products
    WHERE complete
)
SELECT product_type, origin_country, risk_grade, count(*) AS product_rows, count(rtrvl_rsn_cd) AS hazardous_rows,
       count(DISTINCT document) AS documents
FROM used
GROUP BY CUBE (product_type, origin_country, risk_grade)
HAVING product_rows > 0
