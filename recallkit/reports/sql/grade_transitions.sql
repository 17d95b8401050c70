WITH notices AS (
    SELECT document, doc_cycl, min(doc_no) AS spelling, min(level) AS worst, arg_min(risk_grade, level) AS risk_grade
    FROM $graded_products
    WHERE document IS NOT NULL AND doc_cycl IS NOT NULL
    GROUP BY ALL
)
SELECT min(spelling) OVER (PARTITION BY document) AS doc_no, doc_cycl, lag(doc_cycl) OVER cycles AS previous_cycl,
       lag(risk_grade) OVER cycles AS previous_grade, risk_grade,
       CASE sign(worst - lag(worst) OVER cycles)
           WHEN -1 THEN 'escalated' WHEN 1 THEN 'eased' ELSE 'same' END AS direction
FROM notices
WINDOW cycles AS (PARTITION BY document ORDER BY doc_cycl)
QUALIFY previous_cycl IS NOT NULL
