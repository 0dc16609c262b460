WITH products AS (
    SELECT 'fact_sales' AS table_name, * FROM dim_product UNION ALL SELECT 'fact_draft', * FROM product_draft
)
SELECT table_name,
       count(*) FILTER (EXISTS (
           FROM products p WHERE p.table_name = f.table_name AND p.product_sk = f.product_sk
               AND p.stock_code != f.stock_code
       )) AS wrong_product,
       count(*) FILTER (EXISTS (
           FROM dim_date d WHERE d.date_sk = f.date_sk AND d.calendar_date != f.invoice_date::DATE
       )) AS wrong_date
FROM {both_facts} f
GROUP BY table_name
