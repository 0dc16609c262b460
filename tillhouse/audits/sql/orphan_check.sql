WITH flagged AS (
    SELECT table_name, present,
           if(table_name = 'fact_sales', product_sk IN (SELECT product_sk FROM dim_product),
              product_sk IN (SELECT product_sk FROM product_draft)) IS NOT TRUE AS no_product,
           (country_sk IN (SELECT country_sk FROM dim_country)) IS NOT TRUE AS no_country,
           (date_sk IN (SELECT date_sk FROM dim_date)) IS NOT TRUE AS no_date
    FROM {both_facts}
)
SELECT table_name, count(present) AS fact_rows,
       count(present) FILTER (no_product) AS without_product,
       count(present) FILTER (no_country) AS without_country,
       count(present) FILTER (no_date) AS without_date,
       count(present) FILTER (no_product OR no_country OR no_date) AS without_any
FROM flagged
GROUP BY table_name
