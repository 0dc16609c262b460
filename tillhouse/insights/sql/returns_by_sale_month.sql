SELECT date_trunc('month', coalesce(sold_at, invoice_date))::DATE AS month_start,
       sum(if(is_cancellation, 0, amount))::DECIMAL(20, 4) AS gross_revenue,
       sum(if(sold_at IS NOT NULL, cancelled_value, 0))::DECIMAL(20, 4) AS returned_value,
       sum(if(is_cancellation AND sold_at IS NULL, cancelled_value, 0))::DECIMAL(20, 4) AS unmatched_value,
       sum(if(is_cancellation, -cancelled_value, amount))::DECIMAL(20, 4) AS net_revenue
FROM fact_sales LEFT JOIN {match_cancellations} ON cancellation_sk = sale_sk
GROUP BY month_start
