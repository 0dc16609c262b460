WITH work_lines AS {loaded_lines}
SELECT * FROM {merged_fact}
