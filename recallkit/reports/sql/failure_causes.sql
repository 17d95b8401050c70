WITH masked AS (
    SELECT *, regexp_replace(regexp_replace(error_message, '\w+://\S+', '<uri>', 'g'), '\d+', '<n>', 'g') AS text
    FROM run_history
    WHERE status = '실패'
)
SELECT process_name, nullif(trim(regexp_replace(text, '\s+', ' ', 'g'), ' '), '') AS cause, count(*) AS failures,
       min(created_at) AS first_seen_at, max(created_at) AS last_seen_at,
       first(error_message ORDER BY created_at DESC NULLS LAST, id DESC) AS last_message
FROM masked
GROUP BY process_name, cause
