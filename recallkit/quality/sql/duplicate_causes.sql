WITH notices AS (
    SELECT min(doc_no) AS doc_no, doc_cycl, count(*) AS product_rows, max(tests) AS inspection_rows,
           max(businesses) AS company_rows, sum(greatest(tests, 1) * greatest(businesses, 1))::BIGINT AS analysis_rows,
           count(DISTINCT (prdct_nm, prdct_type_nm, plor_nm, mnftr_ymd, rtl_term_cn, safe_cert_no, prdct_prmsn_no,
                           rtrvl_rsn_nm, rtrvl_rsn_cd, rpt_ymd, ntfctn_dt, cmd_bgng_dd_cn)) AS versions
    FROM $product_fan_out
    WHERE complete
    GROUP BY document, doc_cycl
)
SELECT * EXCLUDE (versions),
       CASE
           WHEN doc_no IS NULL OR doc_cycl IS NULL THEN 'null_key'
           WHEN product_rows = 1 THEN 'fan_out'
           WHEN versions = 1 THEN 'repeated_product'
           ELSE 'conflicting_products'
       END AS cause
FROM notices
WHERE analysis_rows > 1
