-- The fact after work_lines has been merged into the dimensions, and then into the fact.
WITH dim_product AS {upsert_dim_product}, dim_country AS {upsert_dim_country}, dim_date AS {upsert_dim_date}
SELECT * FROM {upsert_fact}
