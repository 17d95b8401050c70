WITH recall_product AS (SELECT * FROM prior_product)
SELECT * FROM $risk_analysis
