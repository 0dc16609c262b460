WITH reports AS (
    SELECT 1 AS section_no, 1 AS item_no,
           strftime(first_invoice_at, '%Y-%m-%d %H:%M:%S/') || strftime(last_invoice_at, '%Y-%m-%d %H:%M:%S') AS label,
           * EXCLUDE (first_invoice_at, last_invoice_at)
    FROM {overall_indicators}
    UNION ALL BY NAME
    SELECT 2 AS section_no, metric_no // 10 AS item_no, unit AS label, metric_no, value FROM {presentation_metrics}
    UNION ALL BY NAME
    SELECT 3 AS section_no, units_rank AS item_no, stock_code AS label, * EXCLUDE (stock_code, description)
    FROM {product_ranking} WHERE units_rank <= 20
    UNION ALL BY NAME
    SELECT 4 AS section_no, revenue_rank AS item_no, country AS label, * EXCLUDE country FROM {country_ranking}
    UNION ALL BY NAME
    SELECT 5 AS section_no, row_number() OVER (ORDER BY month_start) AS item_no, year_month AS label,
           * EXCLUDE (month_start, year_month)
    FROM {monthly_evolution}
), numbers AS (
    SELECT section_no, item_no::INT AS item_no, label, COLUMNS(* EXCLUDE (section_no, item_no, label))::DECIMAL(24, 4)
    FROM reports
)
SELECT section_no, item_no, measure, label, number AS value
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (section_no, item_no, label)) INTO NAME measure VALUE number)
