WITH measured AS (
    SELECT table_name, column_name, count(value) AS value_count,
           CASE
               WHEN column_name NOT IN ('doc_cycl', 'rpt_ymd') THEN 'VARCHAR(255)'
               WHEN count(value) < count(*) FILTER (present) THEN 'FLOAT'
               ELSE 'INT'
           END AS sql_type,
           count(*) FILTER (length(rtrim(value, ' ')) > 255) AS too_long,
           count(*) FILTER (try_cast(value AS INTEGER)::FLOAT::BIGINT <> try_cast(value AS INTEGER)) AS rounded,
           max(length(rtrim(value, ' ')))::INTEGER AS longest
    FROM $raw_values
    WHERE column_name <> 'ntfctn_dt'
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, sql_type, value_count,
       CASE sql_type WHEN 'FLOAT' THEN rounded WHEN 'INT' THEN 0 ELSE too_long END AS unfit_count,
       CASE sql_type WHEN 'VARCHAR(255)' THEN longest END AS max_length
FROM measured
