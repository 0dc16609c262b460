WITH RECURSIVE names AS (
    SELECT DISTINCT stock_code, nullif(nullif(description, ''), 'SEM_DESCRICAO') AS description
    FROM (SELECT stock_code, description FROM work_lines UNION ALL SELECT stock_code, description FROM dim_product)
), reachable (stock_code, other) AS (
    SELECT stock_code, stock_code FROM names
    UNION
    SELECT reachable.stock_code, there.stock_code
    FROM reachable
    JOIN names here ON here.stock_code = other
    JOIN names there ON there.description = here.description
)
SELECT stock_code, group_code, group_size, descriptions
FROM (SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY ALL)
JOIN (SELECT stock_code, count(description) AS descriptions FROM names GROUP BY ALL) USING (stock_code)
