WITH fact_counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE customer_id)) AS "not_null \0",
           count(sale_sk) - count(DISTINCT sale_sk) AS "unique sale_sk",
           count(whole_key) - count(DISTINCT whole_key) AS "unique natural_key",
           count(product_sk) - count(*) FILTER (product_sk IN (SELECT product_sk FROM product_draft))
               AS "foreign product_sk",
           count(country_sk) - count(*) FILTER (country_sk IN (SELECT country_sk FROM dim_country))
               AS "foreign country_sk",
           count(date_sk) - count(*) FILTER (date_sk IN (SELECT date_sk FROM dim_date)) AS "foreign date_sk",
           count(*) FILTER (length(invoice_no) > 20) AS "length invoice_no",
           count(*) FILTER (length(stock_code) > 50) AS "length stock_code",
           count(*) FILTER (length(batch_id) > 64) AS "length batch_id",
           count(*) FILTER (line_seq <= 0) AS "check line_seq",
           count(*) FILTER (unit_price <= 0) AS "check unit_price",
           count(*) FILTER (quantity <= 0 AND NOT is_cancellation) AS "check quantity"
    FROM (SELECT *, length(invoice_no) || ' ' || line_seq || ' ' || invoice_no || stock_code AS whole_key
          FROM fact_draft)
), product_counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE description)) AS "not_null \0",
           count(product_sk) - count(DISTINCT product_sk) AS "unique product_sk",
           count(stock_code) - count(DISTINCT stock_code) AS "unique stock_code",
           count(*) FILTER (length(stock_code) > 50) AS "length stock_code"
    FROM product_draft
)
SELECT table_name, split_part(name, ' ', 1) AS kind, split_part(name, ' ', 2) AS subject, value AS violations
FROM (
    SELECT 'fact_draft' AS table_name, * FROM (UNPIVOT fact_counts ON COLUMNS(*))
    UNION ALL
    SELECT 'product_draft', * FROM (UNPIVOT product_counts ON COLUMNS(*))
)
WHERE subject != 'whole_key'
