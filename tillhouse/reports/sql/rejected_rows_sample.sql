SELECT reason, line_seq, invoice_no, stock_code, description, quantity, unit_price, customer_id, country
FROM rejected_rows SEMI JOIN {last_successful_run} USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY reason ORDER BY line_seq) <= 7
