SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
       (sum(value IS NULL) FILTER (present))::BIGINT AS null_count,
       (sum(trim(value, ' ') IS NOT DISTINCT FROM '') FILTER (present))::BIGINT AS blank_count
FROM $raw_values
GROUP BY ALL
