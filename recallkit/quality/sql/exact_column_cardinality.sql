SELECT table_name, column_name, count(value) AS value_count, count(DISTINCT value) AS distinct_count
FROM $raw_values
GROUP BY ALL
