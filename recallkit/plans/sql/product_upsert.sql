WITH loads AS (
    SELECT 1 AS load_no, *, p AS whole FROM prior_product p
    UNION ALL SELECT 2, *, p FROM recall_product p
), winners AS (
    SELECT * FROM loads
    WHERE doc_no IS NOT NULL AND doc_cycl IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_no, folded(doc_no), doc_cycl ORDER BY ntfctn_dt DESC NULLS LAST,
        doc_no NULLS FIRST, doc_cycl NULLS FIRST, prdct_nm NULLS FIRST, prdct_type_nm NULLS FIRST, plor_nm NULLS FIRST,
        mnftr_ymd NULLS FIRST, rtl_term_cn NULLS FIRST, safe_cert_no NULLS FIRST, prdct_prmsn_no NULLS FIRST,
        rtrvl_rsn_nm NULLS FIRST, rtrvl_rsn_cd NULLS FIRST, rpt_ymd NULLS FIRST, cmd_bgng_dd_cn NULLS FIRST) = 1
)
SELECT doc_no, doc_cycl, prdct_nm, prdct_type_nm, plor_nm, mnftr_ymd, rtl_term_cn, safe_cert_no, prdct_prmsn_no,
       rtrvl_rsn_nm, rtrvl_rsn_cd, rpt_ymd, ntfctn_dt, cmd_bgng_dd_cn,
       CASE
           WHEN load_no = 1 THEN 'withdrawn'
           WHEN lag(load_no) OVER notice IS NULL THEN 'inserted'
           WHEN whole IS NOT DISTINCT FROM lag(whole) OVER notice THEN 'unchanged'
           ELSE 'updated'
       END AS action
FROM winners
WINDOW notice AS (PARTITION BY folded(doc_no), doc_cycl ORDER BY load_no)
QUALIFY lead(load_no) OVER notice IS NULL
