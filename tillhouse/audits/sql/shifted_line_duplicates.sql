SELECT sale_sk, invoice_no, stock_code, line_seq, batch_id, amount,
       first_value(sale_sk) OVER newest_first AS current_sale_sk,
       first_value(line_seq) OVER newest_first AS current_line_seq
FROM fact_sales
WINDOW newest_first AS (
    PARTITION BY invoice_no, stock_code, quantity, unit_price, invoice_date, customer_id, country_sk
    ORDER BY updated_at DESC, sale_sk DESC
)
QUALIFY batch_id != first_value(batch_id) OVER newest_first
