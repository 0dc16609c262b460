-- Every sales measure for each value of grain in "grained", a set of facts. A row of nulls makes a group of zeros.
WITH summed AS (
    SELECT grain,
           sum(if(NOT is_cancellation, amount, 0))::DECIMAL(20, 4) AS gross_revenue,
           sum(if(is_cancellation, abs(amount), 0))::DECIMAL(20, 4) AS cancelled_value,
           (gross_revenue - cancelled_value)::DECIMAL(20, 4) AS net_revenue,
           coalesce(sum(amount), 0)::DECIMAL(20, 4) AS amount_sum,
           sum(if(NOT is_cancellation, quantity, 0))::BIGINT AS units_sold,
           sum(if(is_cancellation, abs(quantity::BIGINT), 0))::BIGINT AS units_cancelled,
           units_sold - units_cancelled AS net_units,
           count(DISTINCT if(is_cancellation, NULL, invoice_no)) AS sale_invoices,
           count(DISTINCT if(is_cancellation, invoice_no, NULL)) AS cancelled_invoices,
           count(DISTINCT invoice_no) AS total_invoices,
           count(DISTINCT customer_id) AS identified_customers,
           count(DISTINCT stock_code) AS products,
           min(customer_id) AS lowest_customer,
           count(nullif(is_cancellation, false)) AS cancellation_lines,
           count(invoice_no) AS fact_rows,
           fact_rows - count(customer_id) AS null_customers,
           min(invoice_date) AS first_invoice_at,
           max(invoice_date) AS last_invoice_at,
           min(if(is_cancellation, NULL, invoice_date)) AS first_sale_at,
           max(if(is_cancellation, NULL, invoice_date)) AS last_sale_at
    FROM grained
    GROUP BY grain
)
SELECT *,
       coalesce(quotient(net_revenue, sale_invoices), 0)::DECIMAL(20, 4) AS average_ticket,
       coalesce(quotient(gross_revenue, sale_invoices), 0)::DECIMAL(20, 4) AS gross_ticket,
       coalesce(quotient(100 * cancelled_invoices, total_invoices), 0)::DECIMAL(9, 4) AS cancellation_rate_pct
FROM summed
