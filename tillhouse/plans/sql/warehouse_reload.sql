WITH work_lines AS {loaded_lines}
SELECT unnest(['run-1', 'run-2']) AS batch_id, counts.* EXCLUDE (batch_id, bad_lines), total_facts,
       (SELECT count(*) FROM rejected_rows) + unnest([1, 2]) * rows_rejected AS total_quarantine,
       products, max_sale_sk, amount_sum
FROM {load_counts} AS counts POSITIONAL JOIN {merged_totals}
