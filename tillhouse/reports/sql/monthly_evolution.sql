WITH grained AS (SELECT make_date(year(invoice_date), month(invoice_date), 1) AS grain, * FROM fact_sales)
SELECT grain AS month_start, strftime(grain, '%Y-%m') AS year_month, gross_revenue, cancelled_value, net_revenue,
       units_sold, sale_invoices, cancelled_invoices, cancellation_rate_pct
FROM {sales_measures}
