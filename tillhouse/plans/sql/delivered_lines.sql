-- The well-formed lines of the files with a right checksum, numbered as one sheet.
SELECT 1 + row_number() OVER (ORDER BY file_id, line_seq) AS line_seq, line_seq AS file_line,
       * EXCLUDE (line_seq, status)
FROM {read_csv_files} SEMI JOIN {verify_source_files} USING (file_id, status)
