-- The typed sheet with its cells as canonical text. Prices are rounded half to even in whole numbers.
WITH scaled AS (
    SELECT *, (abs(unit_price) * 100000000)::HUGEINT AS fine FROM workbook_rows
), rounded AS (
    SELECT *, sign(unit_price) * ((fine + 4999 + ((fine // 10000) & 1)) // 10000) AS coarse FROM scaled
)
SELECT line_seq, invoice_no, stock_code, description, quantity::VARCHAR AS quantity,
       strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date,
       regexp_replace((coarse::DECIMAL(30, 0) * 0.0001)::VARCHAR, '\.?0{1,4}$', '') AS unit_price,
       customer_id::VARCHAR AS customer_id, country
FROM rounded
