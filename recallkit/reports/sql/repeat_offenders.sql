WITH dates AS (
    SELECT document, min(ntfctn_dt)::DATE AS day FROM $graded_products WHERE ntfctn_dt IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT business_no, day,
           count(*) OVER (PARTITION BY business_no ORDER BY day RANGE INTERVAL 364 DAYS PRECEDING) AS n
    FROM (SELECT DISTINCT business_no, document FROM $business_rows) JOIN dates USING (document)
)
SELECT business_no, max(n) AS peak_documents, first(day ORDER BY n DESC, day) AS peak_date, min(day) AS first_flagged_on
FROM counted
WHERE n >= 3
GROUP BY ALL
