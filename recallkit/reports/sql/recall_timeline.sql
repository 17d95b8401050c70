WITH dates AS (FROM $written_dates)
SELECT doc_no, doc_cycl, made.day AS made_on, reported.day AS reported_on, ntfctn_dt::DATE AS notified_on,
       started.day AS started_on, (reported_on - made_on)::INTEGER AS days_to_report,
       (notified_on - reported_on)::INTEGER AS days_to_notify, (started_on - notified_on)::INTEGER AS days_to_start
FROM recall_product
LEFT JOIN dates made ON made.written = mnftr_ymd
LEFT JOIN dates reported ON reported.written = rpt_ymd::VARCHAR
LEFT JOIN dates started ON started.written = cmd_bgng_dd_cn
