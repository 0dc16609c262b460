-- The work lines that a load of sheet_rows merges: all of them, or none if it fails.
SELECT * FROM {build_work_table} WHERE (SELECT status = 'SUCCESS' FROM {load_counts})
