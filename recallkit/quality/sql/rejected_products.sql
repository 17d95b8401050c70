SELECT *, concat_ws(',', if(prdct_nm IS NULL, 'prdct_nm', NULL), if(prdct_type_nm IS NULL, 'prdct_type_nm', NULL),
                    if(plor_nm IS NULL, 'plor_nm', NULL)) AS missing_columns
FROM recall_product
WHERE missing_columns <> ''
