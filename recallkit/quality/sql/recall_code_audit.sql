SELECT rtrvl_rsn_cd AS recall_code, count(*) AS product_rows, is_hazardous, risk_grade,
       coalesce(list_unique(regexp_extract_all(rtrvl_rsn_cd, '[123]')), 0)::INTEGER AS rules_matched
FROM $graded_products
GROUP BY ALL
