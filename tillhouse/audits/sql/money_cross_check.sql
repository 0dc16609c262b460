WITH lines AS (
    SELECT true AS from_sheet, invoice_date, is_cancellation, amount FROM {build_work_table}
    UNION ALL
    SELECT false, invoice_date, is_cancellation, amount FROM fact_sales
), valued AS (
    SELECT *, if(is_cancellation, 0, amount) AS gross, if(is_cancellation, -abs(amount), amount) AS net FROM lines
)
SELECT make_date(year(invoice_date), month(invoice_date), 1) AS month_start,
       count(*) FILTER (from_sheet) AS sheet_lines, count(*) FILTER (NOT from_sheet) AS fact_lines,
       sum(if(from_sheet, gross, 0))::DECIMAL(20, 4) AS sheet_gross,
       sum(if(from_sheet, 0, gross))::DECIMAL(20, 4) AS fact_gross,
       sum(if(from_sheet, net, 0))::DECIMAL(20, 4) AS sheet_net,
       sum(if(from_sheet, 0, net))::DECIMAL(20, 4) AS fact_net,
       (sheet_net - fact_net)::DECIMAL(20, 4) AS net_difference,
       (sheet_lines, sheet_gross, sheet_net) = (fact_lines, fact_gross, fact_net) AS agrees
FROM valued
GROUP BY month_start
