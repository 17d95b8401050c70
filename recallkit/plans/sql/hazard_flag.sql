SELECT doc_no, doc_cycl, rtrvl_rsn_cd AS recall_code, is_hazardous FROM $graded_products
