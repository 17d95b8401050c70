WITH pairs AS (
    SELECT min(plor_nm) OVER (PARTITION BY folded(plor_nm)) AS origin_country, category,
           (document, p.doc_cycl) AS notice
    FROM $graded_products p JOIN $keyword_category t ON folded(t.doc_no) = document AND t.doc_cycl = p.doc_cycl
    WHERE plor_nm IS NOT NULL
), countries AS (SELECT origin_country, count(DISTINCT notice) AS all_notices FROM pairs GROUP BY ALL)
SELECT origin_country, category, count(DISTINCT notice) AS notices, notices / any_value(all_notices) AS share
FROM pairs JOIN countries USING (origin_country)
GROUP BY origin_country, category
