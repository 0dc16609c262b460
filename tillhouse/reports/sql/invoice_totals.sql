WITH grained AS (SELECT invoice_no AS grain, * FROM fact_sales)
SELECT grain AS invoice_no, first_invoice_at AS invoice_at, cancellation_lines > 0 AS is_cancellation,
       lowest_customer AS customer_id, fact_rows AS line_count, products, net_units,
       gross_revenue, cancelled_value, net_revenue
FROM {sales_measures}
