WITH grained AS (
    SELECT struct_pack(country, year_no, quarter_no, weekday_name) AS grain, fact_sales.*
    FROM fact_sales JOIN dim_country USING (country_sk) JOIN dim_date USING (date_sk)
)
SELECT unnest(grain), trading_days, gross_revenue, cancelled_value, net_revenue, units_sold, sale_invoices,
       average_ticket
FROM {sales_measures}
JOIN (SELECT grain, count(DISTINCT date_sk) AS trading_days FROM grained GROUP BY ALL) USING (grain)
