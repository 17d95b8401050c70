SELECT CASE
           WHEN CAST(COLUMNS(*) AS VARCHAR)
               NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')
           THEN COLUMNS(*)
       END AS "\0"
FROM recall_product
