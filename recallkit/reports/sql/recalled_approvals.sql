WITH approvals AS (
    SELECT *, unnest(['certificate', 'permit']) AS kind, trim(unnest([safe_cert_no, prdct_prmsn_no]), ' ') AS number
    FROM $graded_products
    WHERE doc_no IS NOT NULL
)
SELECT kind, number AS approval_no, count(DISTINCT document) AS documents, min(ntfctn_dt)::DATE AS first_notified_on,
       max(ntfctn_dt)::DATE AS last_notified_on, arg_min(risk_grade, level) AS risk_grade
FROM approvals
WHERE regexp_matches(number, '[1-9]')
GROUP BY kind, number
HAVING documents >= 2
