WITH validations AS (SELECT * FROM run_history WHERE process_name = '데이터 검증' AND created_at IS NOT NULL),
loads AS (
    SELECT * FROM run_history
    WHERE process_name = 'ETL 프로세스' AND created_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY created_at)
)
SELECT v.id AS validation_id, v.created_at AS validated_at, v.status AS validation_status,
       l.id AS load_id, l.created_at AS loaded_at, l.status AS load_status
FROM validations v ASOF LEFT JOIN loads l ON v.created_at >= l.created_at
WHERE l.status IS DISTINCT FROM '성공'
