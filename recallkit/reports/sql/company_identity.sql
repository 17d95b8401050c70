WITH RECURSIVE sites AS (
    SELECT DISTINCT business_no, nullif(trim(bzenty_nm, ' '), '') AS name, nullif(trim(bzenty_addr, ' '), '') AS address
    FROM $business_rows
), links AS (
    SELECT DISTINCT a.business_no AS one, b.business_no AS other FROM sites a JOIN sites b USING (name, address)
),
reach(business_no, reached) AS (
    SELECT business_no, business_no FROM sites
    UNION
    SELECT business_no, other FROM reach JOIN links ON one = reached
)
SELECT business_no, min(reached) AS firm_no, count(*) AS firm_size FROM reach GROUP BY ALL
