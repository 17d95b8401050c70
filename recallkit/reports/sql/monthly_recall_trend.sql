WITH notified AS (SELECT risk_grade, date_trunc('month', ntfctn_dt)::DATE AS month_start FROM $graded_products),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM notified
),
calendar AS (SELECT unnest(['위험', '주의', '관심', '정상']) AS risk_grade, month_start FROM months),
counts AS (
    SELECT c.risk_grade, c.month_start, count(n.month_start) AS product_rows
    FROM calendar c LEFT JOIN notified n USING (risk_grade, month_start)
    GROUP BY ALL
)
SELECT *, avg(product_rows) OVER (grade ROWS 11 PRECEDING) AS trailing_average,
       lag(product_rows, 12) OVER grade AS year_ago_rows
FROM counts
WINDOW grade AS (PARTITION BY risk_grade ORDER BY month_start)
