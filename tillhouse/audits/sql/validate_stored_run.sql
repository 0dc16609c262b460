-- The sheet stands for the latest run's staging. The expected values are the documented baseline.
WITH latest AS {last_successful_run},
hashes AS (
    SELECT coalesce(sum(lines), 0)::BIGINT AS staged, count(*) FILTER (lines > 1) AS repeated_hashes,
           staged - count(*) AS excess_by_hash
    FROM (SELECT count(*) AS lines FROM {stage_sheet} GROUP BY row_hash)
), rejects AS (
    SELECT count(DISTINCT line_seq) AS rejected, count(*) FILTER (reason = 'DUPLICATA_INTEGRAL') AS duplicate_rejects,
           count(*) FILTER (reason = 'QUANTIDADE_INVALIDA') AS quantity_rejects,
           count(*) FILTER (reason = 'PRECO_UNITARIO_INVALIDO') AS price_rejects
    FROM rejected_rows SEMI JOIN latest USING (batch_id)
), approved AS (SELECT count(*) AS valid FROM work_lines SEMI JOIN latest USING (batch_id))
SELECT batch_id, rows_source, staged, valid, rejected, rows_source - staged AS source_difference,
       staged - valid - rejected AS routing_difference, repeated_hashes, excess_by_hash, duplicate_rejects,
       quantity_rejects, price_rejects, excess_by_hash - duplicate_rejects AS hash_difference, cancellation_lines,
       fact_rows,
       (staged != 541909)::INT + (duplicate_rejects != 5268)::INT + (quantity_rejects != 1336)::INT
           + (price_rejects != 1176)::INT + (cancellation_lines != 9251)::INT + (fact_rows != 534129)::INT
           AS baseline_misses
FROM latest POSITIONAL JOIN hashes POSITIONAL JOIN rejects POSITIONAL JOIN approved POSITIONAL JOIN {overall_indicators}
WHERE batch_id IS NOT NULL
