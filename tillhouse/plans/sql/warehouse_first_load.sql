WITH fact_sales AS {loaded_lines}
SELECT counts.* EXCLUDE bad_lines, sizes.*, gross_revenue, cancelled_value, net_revenue
FROM {load_counts} AS counts
POSITIONAL JOIN (
    SELECT count(DISTINCT stock_code) AS products, count(DISTINCT country) AS countries,
           count(DISTINCT invoice_date::DATE) AS dates
    FROM fact_sales
) AS sizes
POSITIONAL JOIN {overall_indicators}
