SELECT * EXCLUDE source_path
FROM run_log
WHERE status = 'SUCCESS'
QUALIFY row_number() OVER (ORDER BY started_at DESC, batch_id DESC) = 1
