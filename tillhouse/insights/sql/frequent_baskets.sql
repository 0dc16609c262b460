WITH RECURSIVE contents AS (
    SELECT DISTINCT invoice_no, stock_code FROM fact_sales WHERE NOT is_cancellation
), occurrences (invoice_no, stock_codes, baskets) AS (
    SELECT invoice_no, []::VARCHAR[], count(*) OVER () FROM contents GROUP BY invoice_no
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code), baskets
    FROM occurrences JOIN contents USING (invoice_no)
    WHERE len(stock_codes) = 0 OR stock_code > stock_codes[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY stock_codes, stock_code) >= greatest(20000, baskets)
)
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS invoices,
       quotient(100 * invoices, baskets)::DECIMAL(9, 4) AS support_pct
FROM occurrences
WHERE len(stock_codes) >= 2
GROUP BY stock_codes, baskets
