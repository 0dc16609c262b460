SELECT row_hash, count(*) AS occurrences, min(line_seq) AS kept_line, min(COLUMNS(['invoice_no', 'stock_code']))
FROM {stage_sheet}
GROUP BY ALL
HAVING occurrences >= 2
ORDER BY occurrences DESC, row_hash
LIMIT 10
