SELECT revenue_rank, country, gross_revenue, cancelled_value, net_revenue
FROM {country_ranking}
WHERE revenue_rank <= 10
