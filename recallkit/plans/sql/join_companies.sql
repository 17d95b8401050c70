SELECT doc_no, doc_cycl, product_name, test_item, test_spec, test_result,
       company_type, company_name, company_reg_no, company_address
FROM $risk_analysis
