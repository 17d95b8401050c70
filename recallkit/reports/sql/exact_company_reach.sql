SELECT period, count(DISTINCT business_no) AS businesses
FROM (
    SELECT unnest([strftime(ntfctn_dt, '%Y-%m'), strftime(ntfctn_dt, '%Y'), 'all']) AS period, business_no
    FROM $business_rows JOIN $graded_products USING (document, doc_cycl)
    WHERE ntfctn_dt IS NOT NULL
)
GROUP BY ALL
