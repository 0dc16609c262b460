SELECT coalesce(strftime(sold_at, '%Y-%m'), 'UNKNOWN') AS year_month, coalesce(reason, 'VALID') AS outcome,
       count(*) AS line_count
FROM {judged_lines}
GROUP BY ALL
