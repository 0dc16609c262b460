SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS table_rows, count(*) FILTER (copies > 1) AS repeated_keys
FROM (VALUES ('dim_product'), ('product_draft'), ('dim_country'), ('dim_date')) AS names (table_name)
LEFT JOIN (
    SELECT 'dim_product' AS table_name, count(*) AS copies FROM dim_product GROUP BY stock_code
    UNION ALL SELECT 'product_draft', count(*) FROM product_draft GROUP BY stock_code
    UNION ALL SELECT 'dim_country', count(*) FROM dim_country GROUP BY country
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date GROUP BY calendar_date
) USING (table_name)
GROUP BY table_name
