SELECT reason, count(*) AS rejected, quotient(100 * rejected, rows_source)::DECIMAL(20, 4) AS source_pct
FROM rejected_rows JOIN {last_successful_run} USING (batch_id)
GROUP BY reason, rows_source
