WITH sheet_rows AS {workbook_text}, work_lines AS {loaded_lines}
SELECT counts.*,
       'BatchRefused: ' || nullif(bad_lines, 0) || ' valid lines have a missing, overlong or out-of-range value.'
           AS error_message,
       total_facts, (SELECT count(*) FROM rejected_rows) + rows_rejected AS total_quarantine, products
FROM {load_counts} AS counts POSITIONAL JOIN {merged_totals}
