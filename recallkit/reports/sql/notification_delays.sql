SELECT risk_grade, ntfctn_dt::DATE - try_strptime(rpt_ymd::VARCHAR, '%Y%m%d')::DATE AS delay
FROM $graded_products
WHERE rpt_ymd BETWEEN 19000101 AND 20991231 AND delay IS NOT NULL
