SELECT table_name, sum(copies)::BIGINT AS fact_rows, count(*) FILTER (copies > 0) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, fact_rows - distinct_keys AS difference
FROM (SELECT table_name, invoice_no, stock_code, line_seq, count(present) AS copies FROM {both_facts} GROUP BY ALL)
GROUP BY table_name
