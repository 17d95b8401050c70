WITH stored AS $prior_training_examples, wanted AS $training_examples
SELECT *, 'kept' AS action FROM (SELECT * FROM wanted INTERSECT ALL SELECT * FROM stored)
UNION ALL
SELECT *, 'inserted' FROM (SELECT * FROM wanted EXCEPT ALL SELECT * FROM stored)
