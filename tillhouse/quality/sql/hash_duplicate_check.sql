WITH lines AS {judged_lines}
SELECT (SELECT count(*) FROM (SELECT row_hash FROM lines GROUP BY ALL HAVING count(*) > 1)) AS repeated_hashes,
       count(*) - count(DISTINCT row_hash) AS excess_by_hash,
       count(*) FILTER (reason = 'DUPLICATA_INTEGRAL') AS duplicate_rejects,
       excess_by_hash - duplicate_rejects AS difference,
       count(*) FILTER (failed_cells IS NULL) - count(DISTINCT row_hash) FILTER (failed_cells IS NULL)
           - duplicate_rejects AS convertible_difference
FROM lines
