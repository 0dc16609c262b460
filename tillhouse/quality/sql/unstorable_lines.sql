WITH sheet_rows AS {workbook_text}
SELECT * FROM (
    SELECT line_seq,
           unnest(['invoice_no', 'stock_code', 'invoice_date', 'country', 'quantity', 'amount']) AS column_name,
           unnest([CASE WHEN invoice_no IS NULL THEN 'MISSING' WHEN length(invoice_no) > 20 THEN 'TOO_LONG' END,
                   CASE WHEN stock_code IS NULL THEN 'MISSING' WHEN length(stock_code) > 50 THEN 'TOO_LONG' END,
                   CASE WHEN sold_at IS NULL THEN 'MISSING' END,
                   CASE WHEN length(country) > 100 THEN 'TOO_LONG' END,
                   CASE WHEN units NOT BETWEEN -2147483648 AND 2147483647 THEN 'OUT_OF_RANGE' END,
                   CASE WHEN abs(amount) >= 10000000000000000 THEN 'OUT_OF_RANGE' END]) AS problem
    FROM {judged_lines}
    WHERE reason IS NULL
)
WHERE problem IS NOT NULL
