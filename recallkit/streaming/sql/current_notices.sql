SELECT doc_no, doc_cycl, prdct_nm, prdct_type_nm, plor_nm, mnftr_ymd, rtl_term_cn, safe_cert_no, prdct_prmsn_no,
       rtrvl_rsn_nm, rtrvl_rsn_cd, rpt_ymd, ntfctn_dt, cmd_bgng_dd_cn, risk_grade
FROM $graded_products
WHERE doc_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document ORDER BY doc_cycl DESC NULLS LAST, ntfctn_dt DESC NULLS LAST,
        doc_no NULLS FIRST, doc_cycl NULLS FIRST, prdct_nm NULLS FIRST, prdct_type_nm NULLS FIRST, plor_nm NULLS FIRST,
        mnftr_ymd NULLS FIRST, rtl_term_cn NULLS FIRST, safe_cert_no NULLS FIRST, prdct_prmsn_no NULLS FIRST,
        rtrvl_rsn_nm NULLS FIRST, rtrvl_rsn_cd NULLS FIRST, rpt_ymd NULLS FIRST, cmd_bgng_dd_cn NULLS FIRST) = 1
