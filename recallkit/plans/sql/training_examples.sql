WITH cases AS $distinct_examples
SELECT * FROM $case_examples
