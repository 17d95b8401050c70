SELECT product_name, origin_country, test_item, test_result, recall_action, risk_grade, product_type,
       manufactured_on, shelf_life, company_type
FROM $risk_analysis
WHERE test_result IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folded(product_name), folded(origin_country), folded(test_item), folded(test_result),
        folded(recall_action), risk_grade, folded(product_type), folded(manufactured_on), folded(shelf_life),
        folded(company_type)
    ORDER BY product_name, origin_country, test_item, test_result, recall_action, risk_grade, product_type,
       manufactured_on, shelf_life, company_type) = 1
