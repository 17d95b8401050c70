-- Every product row with its document key, flag and grade.
SELECT *,
       folded(doc_no) AS document,
       prdct_nm IS NOT NULL AND prdct_type_nm IS NOT NULL AND plor_nm IS NOT NULL AS complete,
       CAST(rtrvl_rsn_cd IS NOT NULL AS INTEGER) AS is_hazardous,
       coalesce(CAST(list_min(regexp_extract_all(rtrvl_rsn_cd, '[123]')) AS INTEGER), 4) AS level,
       ['위험', '주의', '관심', '정상'][level] AS risk_grade
FROM recall_product
