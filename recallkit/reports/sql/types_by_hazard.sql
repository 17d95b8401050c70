SELECT (row_number() OVER (ORDER BY hazardous_rows DESC, product_type))::INTEGER AS position, * FROM $type_summary
