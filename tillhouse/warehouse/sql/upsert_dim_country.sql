SELECT * FROM dim_country
UNION ALL
SELECT (SELECT coalesce(max(country_sk), 0) FROM dim_country) + row_number() OVER (ORDER BY country),
       country, TIMESTAMP '2025-03-01 03:00:00', TIMESTAMP '2025-03-01 03:00:00'
FROM (SELECT country FROM work_lines EXCEPT SELECT country FROM dim_country)
