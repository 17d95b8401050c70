WITH dates AS (FROM $written_dates), recalls AS (
    SELECT prdct_type_nm,
           TRY_CAST(regexp_extract(trim(rtl_term_cn, ' '), '^(제조일로부터 *)?(\d{1,3}) *개월$', 2) AS INT) AS months,
           coalesce((made.day + to_months(months))::DATE, named.day) - ntfctn_dt::DATE AS days_left
    FROM recall_product
    LEFT JOIN dates made ON made.written = mnftr_ymd
    LEFT JOIN dates named ON named.written = regexp_replace(trim(rtl_term_cn, ' '), '까지$', '')
)
SELECT min(prdct_type_nm) AS product_type, count(*) AS product_rows, count(days_left) AS dated_rows,
       count(*) FILTER (days_left >= 0) AS unexpired_rows, unexpired_rows / nullif(dated_rows, 0) AS unexpired_share,
       avg(days_left) FILTER (days_left >= 0) AS mean_days_left
FROM recalls
GROUP BY folded(prdct_type_nm)
