SELECT batch_id, count(*) AS fact_rows, count(*) FILTER (amount != exact) AS wrong_amounts,
       max(abs(amount - exact))::DECIMAL(20, 4) AS largest_error,
       sum(if(is_cancellation, 0, amount))::DECIMAL(20, 4) AS stored_gross,
       sum(if(is_cancellation, 0, exact))::DECIMAL(20, 4) AS exact_gross,
       (stored_gross - exact_gross)::DECIMAL(20, 4) AS gross_error,
       count(*) FILTER (is_cancellation AND amount > 0) AS positive_cancellations,
       sum(if(is_cancellation AND amount > 0, 2 * amount, 0))::DECIMAL(20, 4) AS net_gap
FROM (SELECT *, unit_price::DECIMAL(38, 4) * quantity AS exact FROM fact_sales)
GROUP BY batch_id
