WITH cases AS (SELECT DISTINCT test_item, test_result, recall_action FROM $risk_analysis)
SELECT * FROM $worded_cases
