SELECT * FROM recall_inspection
