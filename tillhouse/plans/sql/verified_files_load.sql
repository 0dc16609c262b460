WITH delivered AS {delivered_lines},
sheet_rows AS (SELECT * EXCLUDE (file_id, file_line) FROM delivered)
SELECT line_seq, file_id, file_line, row_number() OVER (ORDER BY invoice_no, stock_code, line_seq) AS sale_sk,
       invoice_no, stock_code,
       first_value(description) OVER (PARTITION BY stock_code ORDER BY invoice_date DESC, line_seq DESC) AS description,
       country, invoice_date::DATE AS calendar_date, customer_id, quantity, unit_price, amount, is_cancellation
FROM {loaded_lines} JOIN (SELECT line_seq, file_id, file_line FROM delivered) USING (line_seq)
