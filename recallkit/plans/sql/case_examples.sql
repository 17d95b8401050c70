-- One example per row of `cases`, which the enclosing statement defines.
SELECT CAST(json_object('제품명', product_name, '제조국', origin_country, '제품유형', product_type,
                        '제조일자', manufactured_on, '유통기한', shelf_life, '검사결과', test_result,
                        '업체유형', company_type, '위험도등급', risk_grade) AS VARCHAR) AS input_data,
       output_text
FROM $worded_cases
