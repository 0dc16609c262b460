SELECT invoice_no, stock_code, line_seq,
       CASE WHEN f.batch_id IS NULL THEN 'INSERT'
            WHEN w.batch_id IS NULL THEN 'RETAIN'
            WHEN f.customer_id IS DISTINCT FROM w.customer_id OR f.country IS DISTINCT FROM w.country
                 OR f.quantity != w.quantity OR f.unit_price != w.unit_price OR f.amount != w.amount
                 OR f.is_cancellation != w.is_cancellation OR f.invoice_date != w.invoice_date THEN 'UPDATE'
            WHEN f.batch_id != w.batch_id THEN 'RESTAMP'
            ELSE 'SAME' END AS action,
       sale_sk, f.amount AS old_amount, w.amount AS new_amount,
       if(w.batch_id IS NULL, 0, w.amount - coalesce(f.amount, 0))::DECIMAL(20, 4) AS amount_change
FROM (SELECT fact_sales.*, country FROM fact_sales LEFT JOIN dim_country USING (country_sk)) f
FULL JOIN work_lines w USING (invoice_no, stock_code, line_seq)
