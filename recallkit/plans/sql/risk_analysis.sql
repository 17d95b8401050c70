SELECT p.doc_no, p.doc_cycl, prdct_nm AS product_name, prdct_type_nm AS product_type, plor_nm AS origin_country,
       mnftr_ymd AS manufactured_on, rtl_term_cn AS shelf_life, safe_cert_no AS safety_cert_no,
       prdct_prmsn_no AS permit_no, rtrvl_rsn_nm AS recall_action, rtrvl_rsn_cd AS recall_code,
       rpt_ymd AS reported_on, ntfctn_dt AS notified_at, cmd_bgng_dd_cn AS recall_start,
       icpt_insp_artcl_cn AS test_item, icpt_insp_spcfct_cn AS test_spec, icpt_insp_rslt_cn AS test_result,
       bzenty_type_nm AS company_type, bzenty_nm AS company_name, bzenty_brno AS company_reg_no,
       bzenty_addr AS company_address, is_hazardous, risk_grade
FROM $graded_products p
LEFT JOIN recall_inspection i ON folded(i.doc_no) = p.document AND i.doc_cycl = p.doc_cycl
LEFT JOIN recall_company c ON folded(c.doc_no) = p.document AND c.doc_cycl = p.doc_cycl
WHERE complete
