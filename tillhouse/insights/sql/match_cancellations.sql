SELECT c.sale_sk AS cancellation_sk, abs(c.amount) AS cancelled_value, s.sale_sk AS matched_sale_sk,
       s.invoice_date AS sold_at, (c.invoice_date::DATE - s.invoice_date::DATE)::INTEGER AS days_between,
       abs(c.quantity::BIGINT) > s.quantity AS exceeds_sale
FROM (SELECT * FROM fact_sales WHERE is_cancellation) c
ASOF LEFT JOIN (
    SELECT *
    FROM fact_sales
    WHERE NOT is_cancellation
    QUALIFY sale_sk = max(sale_sk) OVER (PARTITION BY customer_id, stock_code, invoice_date)
) s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.invoice_date <= c.invoice_date
