SELECT * FROM rejected_rows
UNION ALL
SELECT (SELECT coalesce(max(reject_id), 0) FROM rejected_rows) + row_number() OVER (ORDER BY line_seq),
       batch_id, line_seq, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, reason,
       CASE reason
           WHEN 'ERRO_CONVERSAO_TIPO' THEN 'Quantity, invoice date, unit price or customer is not a value of its type.'
           WHEN 'DUPLICATA_INTEGRAL' THEN 'All eight cells repeat those of an earlier line.'
           WHEN 'QUANTIDADE_INVALIDA'
               THEN 'The quantity is missing, or is not above zero although the line is no cancellation.'
           ELSE 'The unit price is missing or not above zero.' END,
       TIMESTAMP '2025-03-01 03:00:00'
FROM {judged_lines} ANTI JOIN rejected_rows USING (batch_id, line_seq, reason)
WHERE reason IS NOT NULL
