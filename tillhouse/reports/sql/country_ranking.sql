WITH grained AS (SELECT country_sk AS grain, * FROM fact_sales)
SELECT country, gross_revenue, cancelled_value, net_revenue, units_sold, sale_invoices, identified_customers,
       row_number() OVER (ORDER BY net_revenue DESC, country) AS revenue_rank
FROM {sales_measures} JOIN dim_country ON country_sk = grain
