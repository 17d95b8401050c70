WITH held AS (
    SELECT DISTINCT folded(doc_no) AS document, trim(icpt_insp_artcl_cn, ' ') AS item
    FROM recall_inspection
    WHERE doc_no IS NOT NULL AND item <> ''
), twos AS (SELECT document, [a.item, b.item] AS items FROM held a JOIN held b USING (document) WHERE a.item < b.item),
common_twos AS (SELECT * FROM twos QUALIFY count(*) OVER (PARTITION BY items) >= 5),
threes AS (
    SELECT document, items || [item] AS items FROM common_twos t JOIN held USING (document) WHERE t.items[2] < item
),
common_threes AS (SELECT * FROM threes QUALIFY count(*) OVER (PARTITION BY items) >= 5),
fours AS (
    SELECT document, items || [item] AS items FROM common_threes t JOIN held USING (document) WHERE t.items[3] < item
)
SELECT items AS test_items, count(*) AS documents, count(*) / (SELECT count(DISTINCT document) FROM held) AS support
FROM (FROM common_twos UNION ALL FROM common_threes UNION ALL FROM fours)
GROUP BY items
HAVING documents >= 5 AND 500 * documents >= (SELECT count(DISTINCT document) FROM held)
