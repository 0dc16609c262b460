WITH named AS (
    SELECT stock_code, description, true AS given
    FROM work_lines
    WINDOW preference AS (PARTITION BY stock_code ORDER BY description IS NULL, invoice_date DESC, line_seq DESC)
    QUALIFY row_number() OVER preference = 1
)
SELECT coalesce(product_sk, (SELECT coalesce(max(product_sk), 0) FROM dim_product)
                            + row_number() OVER (PARTITION BY product_sk IS NULL ORDER BY stock_code)) AS product_sk,
       stock_code,
       if(given, named.description, old.description) AS description,
       coalesce(created_at, TIMESTAMP '2025-03-01 03:00:00') AS created_at,
       if(updated_at IS NULL OR (given AND named.description IS DISTINCT FROM old.description),
          TIMESTAMP '2025-03-01 03:00:00', updated_at) AS updated_at
FROM dim_product AS old FULL JOIN named USING (stock_code)
