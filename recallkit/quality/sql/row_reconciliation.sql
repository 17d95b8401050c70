SELECT *, stored_rows = expected_rows AS balanced
FROM (
    SELECT (SELECT count(*) FROM recall_product) AS product_rows, count(*) AS kept_rows,
           count(*) FILTER (tests = 0) AS without_tests, count(*) FILTER (businesses = 0) AS without_companies,
           count(*) FILTER (tests > 1 AND businesses > 1) AS multiplied_rows,
           coalesce(sum(greatest(tests, 1) * greatest(businesses, 1)), 0)::BIGINT AS expected_rows,
           coalesce(max(greatest(tests, 1) * greatest(businesses, 1)), 0) AS largest_fanout,
           (SELECT count(*) FROM $risk_analysis) AS stored_rows
    FROM $product_fan_out
    WHERE complete
)
