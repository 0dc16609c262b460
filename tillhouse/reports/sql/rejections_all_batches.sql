SELECT reason, count(*) AS rejected FROM rejected_rows GROUP BY ALL
