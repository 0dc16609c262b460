-- The file id is put in front of the description, so that lines of different files are never copies.
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_id, line_seq) AS place
    FROM {read_csv_files}
    WHERE file_id IN (SELECT file_id FROM {verify_source_files} WHERE status = 'OK')
), sheet_rows AS (
    SELECT * EXCLUDE (file_id, status, place) REPLACE (place AS line_seq,
           concat(file_id, ':', description) AS description)
    FROM lines
    WHERE status = 'OK'
)
SELECT file_id,
       CASE WHEN files.status != 'OK' THEN files.status
            WHEN bool_or(lines.status = 'BAD_HEADER') THEN 'BAD_HEADER'
            ELSE 'LOADED' END AS status,
       count(*) FILTER (lines.status = 'MALFORMED') AS malformed_lines,
       count(*) FILTER (lines.status = 'OK') AS staged_lines,
       count(reason) AS rejected_lines,
       count(*) FILTER (reason = 'DUPLICATA_INTEGRAL') AS duplicate_lines,
       staged_lines - rejected_lines AS valid_lines
FROM {verify_source_files} AS files
LEFT JOIN lines USING (file_id)
LEFT JOIN {classify_lines} AS judged ON judged.line_seq = place
GROUP BY file_id, files.status
