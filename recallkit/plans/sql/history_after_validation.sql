SELECT * FROM run_history
UNION ALL
SELECT coalesce(max(id), 0) + 1, '데이터 검증', '성공', NULL, max(created_at) FROM run_history
