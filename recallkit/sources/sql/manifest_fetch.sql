WITH fetched AS (
    SELECT snapshot_id, table_name, uri,
           CASE WHEN http_status IS NULL THEN 'missing'
                WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
           CASE WHEN http_status < 400 THEN coalesce(content, ''::BLOB) END AS bytes
    FROM source_manifest LEFT JOIN source_files USING (uri)
)
SELECT snapshot_id, table_name, uri, outcome, octet_length(bytes) AS byte_count, sha256(bytes) AS sha256,
       bool_and(outcome = 'ok') OVER (PARTITION BY snapshot_id) AS snapshot_ok
FROM fetched
