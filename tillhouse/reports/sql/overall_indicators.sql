WITH grained AS (SELECT 'all' AS grain, * FROM fact_sales UNION ALL BY NAME SELECT 'all' AS grain)
SELECT gross_revenue, cancelled_value, net_revenue, units_sold, units_cancelled, net_units, average_ticket,
       gross_ticket, cancellation_rate_pct, sale_invoices, cancelled_invoices, total_invoices, cancellation_lines,
       null_customers, fact_rows, first_invoice_at, last_invoice_at
FROM {sales_measures}
