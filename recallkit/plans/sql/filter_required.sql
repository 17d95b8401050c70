SELECT * FROM recall_product WHERE prdct_nm IS NOT NULL AND prdct_type_nm IS NOT NULL AND plor_nm IS NOT NULL
