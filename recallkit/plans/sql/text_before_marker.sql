SELECT *,
       if(contains(test_result, '검출'),
          regexp_extract(test_result, '(?s)^[\pZ\t-\r\x1c-\x1f\x85]*(.*?)[\pZ\t-\r\x1c-\x1f\x85]*검출', 1),
          NULL) AS detected
FROM recall_inspection tests(doc_no, doc_cycl, test_item, test_spec, test_result)
