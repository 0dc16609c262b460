-- Converted lines with their place among equal lines, their rejection reason, and whether they fit the work table.
WITH placed AS (
    SELECT *, coalesce(regexp_matches(invoice_no, '^[Cc]'), false) AS is_cancellation,
           price::DECIMAL(38, 4) * units AS amount,
           row_number() OVER (copies ORDER BY line_seq) AS occurrence,
           count(*) OVER copies AS group_size,
           min(line_seq) OVER copies AS kept_line
    FROM {converted_lines}
    WINDOW copies AS (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
    )
)
SELECT *,
       CASE WHEN failed_cells IS NOT NULL THEN 'ERRO_CONVERSAO_TIPO'
            WHEN occurrence > 1 THEN 'DUPLICATA_INTEGRAL'
            WHEN units IS NULL OR (units <= 0 AND NOT is_cancellation) THEN 'QUANTIDADE_INVALIDA'
            WHEN price IS NULL OR price <= 0 THEN 'PRECO_UNITARIO_INVALIDO' END AS reason,
       coalesce(length(invoice_no) <= 20 AND length(stock_code) <= 50 AND coalesce(length(country), 0) <= 100
                AND sold_at IS NOT NULL AND units BETWEEN -2147483648 AND 2147483647
                AND abs(amount) < 10000000000000000, false) AS storable
FROM placed
