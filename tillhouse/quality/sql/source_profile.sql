SELECT count(*) AS source_rows,
       count(*) - count(customer_id) AS null_customers,
       count(*) - count(description) AS null_descriptions,
       count(*) FILTER (is_cancellation) AS cancellation_lines,
       count(*) FILTER (units <= 0) AS quantity_not_positive,
       count(*) FILTER (units <= 0 AND NOT is_cancellation) AS sale_quantity_not_positive,
       count(*) FILTER (price = 0) AS price_zero,
       count(*) FILTER (price < 0) AS price_negative,
       min(sold_at) AS first_invoice_at,
       max(sold_at) AS last_invoice_at,
       count(failed_cells) AS unconvertible_lines,
       count(*) FILTER (occurrence > 1) AS excess_duplicates
FROM {judged_lines}
