-- The day that each date text of the product table stands for, if it stands for one.
WITH texts AS (
    SELECT DISTINCT unnest([
        mnftr_ymd, rpt_ymd::VARCHAR, cmd_bgng_dd_cn, regexp_replace(trim(rtl_term_cn, ' '), '까지$', '')
    ]) AS written
    FROM recall_product
), trimmed AS (SELECT written, trim(written, ' ') AS text FROM texts)
SELECT written, try_strptime(text, ['%Y%m%d', '%Y-%m-%d', '%Y.%m.%d', '%Y/%m/%d', '%Y년 %m월 %d일'])::DATE AS day
FROM trimmed
WHERE regexp_full_match(text, '\d{8}|\d{4}[-./]\d\d[-./]\d\d|\d{4}년 \d\d?월 \d\d?일')
  AND year(day) BETWEEN 1900 AND 2099
