SELECT * FROM run_log ANTI JOIN work_lines USING (batch_id)
UNION ALL
SELECT batch_id, coalesce(started_at, TIMESTAMP '2025-03-01 03:00:00'), TIMESTAMP '2025-03-01 03:00:00', 'SUCCESS',
       source_path, coalesce(rows_source, 0), coalesce(rows_staged, 0), worked, coalesce(rejects, 0),
       coalesce(repeats, 0), coalesce(facts, 0), NULL
FROM (SELECT batch_id, count(*) AS worked FROM work_lines GROUP BY ALL)
LEFT JOIN (
    SELECT batch_id, count(*) AS rejects, count(*) FILTER (reason = 'DUPLICATA_INTEGRAL') AS repeats
    FROM rejected_rows
    GROUP BY ALL
) USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS facts FROM fact_sales GROUP BY ALL) USING (batch_id)
LEFT JOIN run_log USING (batch_id)
