SELECT invoice_no, count(*) AS line_count,
       concat_ws(',', if(count(DISTINCT [customer_id]) > 1, 'customer', NULL),
                      if(count(DISTINCT country_sk) > 1, 'country', NULL),
                      if(count(DISTINCT invoice_date::DATE) > 1, 'day', NULL),
                      if(count(DISTINCT is_cancellation) > 1, 'flag', NULL)) AS differ_in
FROM fact_sales
GROUP BY invoice_no
HAVING differ_in != ''
