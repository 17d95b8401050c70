SELECT ntfctn_dt::DATE AS notified_on, risk_grade, count(*) AS product_rows, count(rtrvl_rsn_cd) AS hazardous_rows,
       count(*) FILTER (NOT complete) AS rejected_rows
FROM $graded_products
GROUP BY ALL
