SELECT 'run-1' AS batch_id, count(*) AS rows_source, count(*) AS staged,
       count(*) FILTER (reason IS NULL AND storable) AS valid, count(reason) AS rejected,
       0::BIGINT AS source_difference, count(*) FILTER (reason IS NULL AND NOT storable) AS routing_difference
FROM {judged_lines}
