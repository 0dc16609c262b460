SELECT line_seq, batch_id, invoice_no, stock_code, coalesce(description, 'SEM_DESCRICAO') AS description,
       try_cast(units AS INTEGER) AS quantity, sold_at AS invoice_date, price AS unit_price, customer AS customer_id,
       coalesce(country, 'NAO_INFORMADO') AS country, is_cancellation,
       try_cast(amount AS DECIMAL(20, 4)) AS amount, row_hash
FROM {judged_lines}
WHERE reason IS NULL AND storable
