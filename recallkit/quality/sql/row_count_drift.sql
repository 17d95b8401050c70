WITH counts AS (
    SELECT subject, run_id, logged_at, metric_value AS row_count
    FROM past_findings
    WHERE check_name = 'row_count' AND subject IS NOT NULL AND metric_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject, run_id ORDER BY logged_at DESC, metric_value DESC) = 1
), paired AS (
    SELECT *, lag(row_count) OVER (PARTITION BY subject ORDER BY logged_at, run_id) AS previous_count FROM counts
)
SELECT *, (row_count - previous_count) / nullif(previous_count, 0) AS relative_change,
       coalesce(10 * abs(row_count - previous_count) > abs(previous_count), false) AS jumped
FROM paired
