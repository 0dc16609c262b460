SELECT 'run-1' AS batch_id, *,
       sha256(array_to_string([
           coalesce(cell, chr(30))
           FOR cell IN [invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country]
       ], chr(31))) AS row_hash
FROM (
    SELECT line_seq, nullif(regexp_replace(COLUMNS(* EXCLUDE line_seq), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
    FROM sheet_rows
) AS cleaned (line_seq, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
WHERE coalesce(invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
    IS NOT NULL
