SELECT line_seq, reason, sale_sk, f.batch_id AS stored_batch_id,
       CASE WHEN reason IS NOT NULL THEN if(sale_sk IS NULL, 'REJECTED', 'REJECTED_BUT_STORED')
            WHEN sale_sk IS NULL THEN 'NEW'
            WHEN units = f.quantity AND price = f.unit_price AND sold_at = f.invoice_date
                 AND customer IS NOT DISTINCT FROM f.customer_id THEN 'SAME'
            ELSE 'CHANGED' END AS state
FROM {judged_lines} LEFT JOIN fact_sales f USING (invoice_no, stock_code, line_seq)
