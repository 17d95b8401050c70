SELECT doc_no, doc_cycl, coalesce(nullif(rtrvl_rsn_nm, ''), '검사결과 부적합') AS fallback_text FROM recall_product
