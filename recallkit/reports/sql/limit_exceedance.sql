WITH parts AS (
    SELECT icpt_insp_artcl_cn AS test_item,
           regexp_extract(replace(icpt_insp_spcfct_cn, ' ', ''), '(?s)^(\d+(?:,\d{3})*(?:\.\d+)?)(.*)(이하|이상)\z',
                          ['number', 'unit', 'bound']) AS spec,
           regexp_extract(replace(icpt_insp_rslt_cn, ' ', ''), '(?s)^(\d+(?:,\d{3})*(?:\.\d+)?)(.*?)(?:검출)?\z',
                          ['number', 'unit']) AS result
    FROM recall_inspection
), ratios AS (
    SELECT test_item, try_cast(replace(spec.number, ',', '') AS DOUBLE) AS allowed,
           try_cast(replace(result.number, ',', '') AS DOUBLE) AS measured,
           if(spec.bound = '이하', measured / allowed, allowed / measured) AS ratio
    FROM parts
    WHERE lower(spec.unit) = lower(result.unit) AND allowed > 0 AND measured > 0
)
SELECT test_item, count(*) AS measured_rows, count(*) FILTER (ratio > 1) AS violations,
       (list_sort(list(ratio))[(count(*) + 1) // 2] + list_sort(list(ratio))[count(*) // 2 + 1]) / 2 AS median_ratio,
       max(ratio) AS worst_ratio
FROM ratios
GROUP BY test_item
