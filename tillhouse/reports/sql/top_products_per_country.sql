WITH grained AS (
    SELECT struct_pack(country_sk, product_sk, month_start := make_date(year(invoice_date), month(invoice_date), 1))
           AS grain, *
    FROM fact_sales
)
SELECT country, grain.month_start,
       row_number() OVER (PARTITION BY country, grain.month_start ORDER BY net_units DESC, stock_code) AS units_rank,
       stock_code, description, net_units, net_revenue
FROM {sales_measures}
JOIN dim_product ON product_sk = grain.product_sk
JOIN dim_country ON country_sk = grain.country_sk
QUALIFY units_rank <= 10
