WITH cases AS (
    SELECT DISTINCT product_name, origin_country, test_item, test_result, recall_action, risk_grade, product_type,
       manufactured_on, shelf_life, company_type
    FROM $risk_analysis
    WHERE test_result IS NOT NULL
)
SELECT * FROM $case_examples
