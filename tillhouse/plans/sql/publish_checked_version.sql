WITH attempts AS (
    SELECT 1 AS attempt, *
    FROM (WITH fact_draft AS (FROM fact_sales), product_draft AS (FROM dim_product) SELECT * FROM {proposal_verdict})
    UNION ALL
    SELECT 2, * FROM {proposal_verdict}
)
SELECT *, coalesce(arg_max(proposed_rows, attempt) FILTER (published) OVER so_far, 0) AS current_rows
FROM attempts
WINDOW so_far AS (PARTITION BY table_name ORDER BY attempt)
