SELECT doc_no, doc_cycl, rtrvl_rsn_cd AS recall_code, risk_grade FROM $graded_products
