WITH sizes AS (SELECT 'SUCCESS' AS status, * FROM {merged_totals}), fact_sales AS {merged_fact}, run_log AS {close_run}
SELECT batch_id, status, rows_valid, rows_rejected, duplicates_removed, rows_fact,
       gross_revenue, cancelled_value, net_revenue, total_facts, products, countries, dates
FROM run_log JOIN {batch_indicators} USING (batch_id) JOIN sizes USING (status) SEMI JOIN work_lines USING (batch_id)
