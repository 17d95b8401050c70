SELECT * FROM recall_product
