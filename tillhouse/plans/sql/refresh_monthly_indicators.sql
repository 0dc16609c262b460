WITH earlier AS (SELECT month_start, net_revenue AS previous_net FROM {monthly_evolution}),
touched AS (
    SELECT invoice_date FROM work_lines
    UNION
    SELECT invoice_date FROM fact_sales SEMI JOIN work_lines USING (invoice_no, stock_code, line_seq)
), fact_sales AS (
    SELECT * FROM fact_sales ANTI JOIN work_lines USING (invoice_no, stock_code, line_seq)
    UNION ALL BY NAME
    SELECT * FROM work_lines
)
SELECT report.* EXCLUDE (year_month, cancellation_rate_pct),
       year_month IN (SELECT strftime(invoice_date, '%Y-%m') FROM touched) AS refreshed, previous_net
FROM {monthly_evolution} AS report LEFT JOIN earlier USING (month_start)
