-- The sizes of fact and dimensions after work_lines has been merged into them.
SELECT count(*) AS total_facts, max(sale_sk) AS max_sale_sk, coalesce(sum(amount), 0)::DECIMAL(20, 4) AS amount_sum,
       (SELECT count(*) FROM {upsert_dim_product}) AS products,
       (SELECT count(*) FROM {upsert_dim_country}) AS countries,
       (SELECT count(*) FROM {upsert_dim_date}) AS dates
FROM {merged_fact}
