WITH grained AS (SELECT customer_id AS grain, * FROM fact_sales WHERE customer_id IS NOT NULL)
SELECT grain AS customer_id, gross_revenue, cancelled_value, net_revenue, sale_invoices, cancelled_invoices,
       average_ticket, cancellation_rate_pct, first_sale_at, last_sale_at,
       row_number() OVER (ORDER BY net_revenue DESC, grain) AS revenue_rank
FROM {sales_measures}
