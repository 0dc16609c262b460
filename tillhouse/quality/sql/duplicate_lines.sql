SELECT line_seq, kept_line, occurrence, group_size, invoice_no, stock_code
FROM {judged_lines}
WHERE reason = 'DUPLICATA_INTEGRAL'
