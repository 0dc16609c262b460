SELECT line_seq, invoice_no, stock_code, reason, count(DISTINCT batch_id) AS batches,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at, count(status) > 0 AS in_latest_run
FROM rejected_rows LEFT JOIN {last_successful_run} USING (batch_id)
GROUP BY ALL
HAVING batches >= 2
