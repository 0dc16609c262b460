WITH changed AS (
    SELECT invoice_no, stock_code, line_seq, product_sk, country_sk, date_sk, customer_id, quantity, unit_price, amount,
           is_cancellation, invoice_date, batch_id
    FROM work_lines
    JOIN dim_product USING (stock_code)
    JOIN dim_country USING (country)
    JOIN dim_date ON calendar_date = invoice_date::DATE
    EXCEPT
    SELECT * EXCLUDE (sale_sk, created_at, updated_at) FROM fact_sales
)
SELECT * FROM fact_sales ANTI JOIN changed USING (invoice_no, stock_code, line_seq)
UNION ALL
SELECT coalesce(sale_sk, (SELECT coalesce(max(sale_sk), 0) FROM fact_sales)
                         + row_number() OVER (PARTITION BY sale_sk IS NULL ORDER BY invoice_no, stock_code, line_seq)),
       changed.*, coalesce(created_at, TIMESTAMP '2025-03-01 03:00:00'), TIMESTAMP '2025-03-01 03:00:00'
FROM changed LEFT JOIN fact_sales USING (invoice_no, stock_code, line_seq)
