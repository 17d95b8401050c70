-- Adds `output_text` to the rows of `cases`, which the enclosing statement defines.
SELECT *,
       CASE
           WHEN coalesce(test_item, '') = '' OR coalesce(test_result, '') = ''
               THEN coalesce(nullif(recall_action, ''), '검사결과 부적합')
           WHEN regexp_matches(test_item, '대장균|황색포도상구균|세균|리스테리아')
               THEN '미생물 오염(' || test_item || ') 기준치 초과로 인한 회수'
           WHEN regexp_matches(test_item, '중금속|납|카드뮴') THEN '중금속(' || test_item || ') 기준치 초과로 인한 회수'
           WHEN regexp_matches(test_item, '보존료|합성') AND contains(test_result, '검출')
               THEN '합성보존료('
                   || regexp_extract(test_result, '(?s)^[\pZ\t-\r\x1c-\x1f\x85]*(.*?)[\pZ\t-\r\x1c-\x1f\x85]*검출', 1)
                   || ') 검출로 인한 회수'
           WHEN regexp_matches(test_item, '보존료|합성') THEN '합성보존료 기준치 초과로 인한 회수'
           WHEN contains(test_item, '이물') THEN '이물질 혼입으로 인한 회수'
           ELSE test_item || ' 기준 부적합으로 인한 회수'
       END AS output_text
FROM cases
