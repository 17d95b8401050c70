SELECT *,
       CASE
           WHEN coalesce(test_item, '') = '' THEN 'unknown'
           WHEN regexp_matches(test_item, '대장균|황색포도상구균|세균|리스테리아') THEN 'microbe'
           WHEN regexp_matches(test_item, '중금속|납|카드뮴') THEN 'heavy_metal'
           WHEN regexp_matches(test_item, '보존료|합성') THEN 'preservative'
           WHEN contains(test_item, '이물') THEN 'foreign_matter'
           ELSE 'other'
       END AS category
FROM recall_inspection tests(doc_no, doc_cycl, test_item, test_spec, test_result)
