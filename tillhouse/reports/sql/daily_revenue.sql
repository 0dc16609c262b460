WITH facts AS (
    SELECT *, invoice_date::DATE AS calendar_date FROM fact_sales JOIN dim_country USING (country_sk)
), period AS (
    SELECT generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY) FROM facts
), days AS (
    SELECT country, unnest((FROM period))::DATE AS calendar_date FROM (SELECT DISTINCT country FROM facts)
), grained AS (
    SELECT struct_pack(country, calendar_date) AS grain, * FROM days LEFT JOIN facts USING (country, calendar_date)
)
SELECT grain.country, grain.calendar_date, fact_rows AS line_count, gross_revenue, cancelled_value, net_revenue,
       sum(net_revenue) OVER (PARTITION BY grain.country ORDER BY grain.calendar_date)::DECIMAL(20, 4) AS running_net
FROM {sales_measures}
