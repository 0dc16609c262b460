-- The rows of the fact and of its draft under their table's name. An empty table gives one row that is not present.
SELECT *
FROM (VALUES ('fact_sales'), ('fact_draft')) AS names (table_name)
LEFT JOIN (
    SELECT 'fact_sales' AS table_name, true AS present, * FROM fact_sales
    UNION ALL
    SELECT 'fact_draft', true, * FROM fact_draft
) USING (table_name)
