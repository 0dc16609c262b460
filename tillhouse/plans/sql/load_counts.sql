-- The log row of a load of sheet_rows. A valid line that is not storable fails it, as does a number below 1.
WITH lines AS (SELECT *, bool_and(line_seq > 0 AND (reason IS NOT NULL OR storable)) OVER () AS loads FROM {judged_lines})
SELECT 'run-1' AS batch_id, if(count(*) FILTER (NOT loads) = 0, 'SUCCESS', 'FAILED') AS status,
       count(*) FILTER (reason IS NULL AND NOT storable) AS bad_lines,
       count(*) AS rows_source, count(*) FILTER (loads) AS rows_staged,
       count(*) FILTER (loads AND reason IS NULL) AS rows_valid, count(reason) FILTER (loads) AS rows_rejected,
       count(*) FILTER (loads AND reason = 'DUPLICATA_INTEGRAL') AS duplicates_removed, rows_valid AS rows_fact
FROM lines
