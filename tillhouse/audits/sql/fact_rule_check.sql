WITH flagged AS (
    SELECT table_name, NOT unit_price > 0 AS price_rule, NOT (is_cancellation OR quantity > 0) AS quantity_rule,
           is_cancellation != (invoice_no LIKE 'C%') AS flag_rule,
           amount != unit_price::DECIMAL(38, 4) * quantity AS amount_rule
    FROM {both_facts}
)
SELECT table_name, count(*) FILTER (price_rule) AS bad_price, count(*) FILTER (quantity_rule) AS bad_quantity,
       count(*) FILTER (flag_rule) AS bad_flag, count(*) FILTER (amount_rule) AS bad_amount,
       count(*) FILTER (price_rule OR quantity_rule OR flag_rule OR amount_rule) AS any_rule
FROM flagged
GROUP BY table_name
