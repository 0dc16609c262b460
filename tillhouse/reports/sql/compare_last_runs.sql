SELECT batch_id, started_at, rows_fact, lead(rows_fact) OVER newest_first AS previous_rows_fact,
       rows_fact - previous_rows_fact AS difference
FROM run_log
WHERE status = 'SUCCESS'
WINDOW newest_first AS (ORDER BY started_at DESC, batch_id DESC)
QUALIFY row_number() OVER newest_first <= 2
