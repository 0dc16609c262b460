SELECT line_seq, units AS quantity, sold_at AS invoice_date, price AS unit_price, customer AS customer_id, failed_cells
FROM {converted_lines}
