-- Size and violations of the two drafts, and whether they may be published together.
SELECT replace(table_name, '_draft', '') AS table_name,
       if(table_name = 'fact_draft', (SELECT count(*) FROM fact_draft), (SELECT count(*) FROM product_draft))
           AS proposed_rows,
       count(*) FILTER (violations > 0) AS broken_constraints, sum(violations)::BIGINT AS violations,
       sum(sum(violations)) OVER () = 0 AS published
FROM {constraint_report} AS report
GROUP BY report.table_name
