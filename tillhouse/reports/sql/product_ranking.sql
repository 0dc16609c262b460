WITH grained AS (SELECT product_sk AS grain, * FROM fact_sales)
SELECT stock_code, description, units_sold, units_cancelled, net_units, gross_revenue, cancelled_value, net_revenue,
       sale_invoices, row_number() OVER (ORDER BY net_units DESC, stock_code) AS units_rank
FROM {sales_measures} JOIN dim_product ON product_sk = grain
