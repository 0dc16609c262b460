WITH work_lines AS (SELECT * REPLACE ('run-2' AS batch_id) FROM {loaded_lines})
SELECT batch_id, count(*) AS fact_rows, min(sale_sk) AS min_sale_sk, max(sale_sk) AS max_sale_sk,
       count(DISTINCT product_sk) AS products, max(product_sk) AS max_product_sk,
       sum(amount)::DECIMAL(20, 4) AS amount_sum
FROM {merged_fact}
GROUP BY batch_id
