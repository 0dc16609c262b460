WITH grained AS (SELECT batch_id AS grain, * FROM run_log LEFT JOIN fact_sales USING (batch_id))
SELECT grain AS batch_id, gross_revenue, cancelled_value, amount_sum AS net_revenue, units_sold, units_cancelled,
       sale_invoices, cancelled_invoices,
       coalesce(quotient(amount_sum, sale_invoices), 0)::DECIMAL(20, 4) AS average_ticket,
       cancellation_rate_pct, fact_rows, null_customers
FROM {sales_measures}
