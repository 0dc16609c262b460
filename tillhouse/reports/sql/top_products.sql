SELECT units_rank, stock_code, description, units_sold, units_cancelled, net_units, net_revenue
FROM {product_ranking}
WHERE units_rank <= 10
