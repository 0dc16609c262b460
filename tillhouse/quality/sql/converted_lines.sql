-- Staged lines with their typed values (units, sold_at, price, customer) and the names of the cells that fail.
WITH converted AS (
    SELECT *,
           if(regexp_full_match(quantity, '-?[0-9]+'), try_cast(quantity AS BIGINT), NULL) AS units,
           if(regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              AND invoice_date >= '0001', try_cast(invoice_date AS TIMESTAMP), NULL) AS sold_at,
           if(regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?'), try_cast(unit_price AS DECIMAL(18, 4)), NULL)
               AS price,
           if(regexp_full_match(customer_id, '-?[0-9]+'), try_cast(customer_id AS BIGINT), NULL) AS customer
    FROM {stage_sheet}
)
SELECT *, nullif(concat_ws(',',
           if(quantity IS NOT NULL AND units IS NULL, 'quantity', NULL),
           if(invoice_date IS NOT NULL AND sold_at IS NULL, 'invoice_date', NULL),
           if(unit_price IS NOT NULL AND price IS NULL, 'unit_price', NULL),
           if(customer_id IS NOT NULL AND customer IS NULL, 'customer_id', NULL)), '') AS failed_cells
FROM converted
