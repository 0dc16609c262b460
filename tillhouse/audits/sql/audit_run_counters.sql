WITH batches AS (
    SELECT batch_id FROM run_log UNION SELECT batch_id FROM rejected_rows UNION SELECT batch_id FROM fact_sales
), counted AS (
    SELECT batch_id, status, rows_rejected AS logged_rejected, rows_fact AS logged_facts,
           (SELECT count(*) FROM rejected_rows r WHERE r.batch_id = batches.batch_id) AS quarantine_rows,
           (SELECT count(DISTINCT line_seq) FROM rejected_rows r WHERE r.batch_id = batches.batch_id)
               AS quarantine_lines,
           (SELECT count(*) FROM fact_sales f WHERE f.batch_id = batches.batch_id) AS current_facts
    FROM batches LEFT JOIN run_log USING (batch_id)
)
SELECT *, logged_rejected - quarantine_rows AS rejected_difference, logged_facts - current_facts AS fact_difference,
       (quarantine_rows > 0 OR current_facts > 0) AND status IS DISTINCT FROM 'SUCCESS' AS left_rows_behind
FROM counted
