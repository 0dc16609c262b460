WITH months AS (SELECT *, row_number() OVER (ORDER BY month_start) AS place FROM {monthly_evolution}),
items (card, item_no, label, value) AS (
    SELECT unnest(['gross_revenue', 'cancelled_value', 'net_revenue', 'units_sold', 'average_ticket',
           'cancellation_rate_pct']),
           1, NULL, unnest([gross_revenue, cancelled_value, net_revenue, units_sold, average_ticket,
               cancellation_rate_pct])
    FROM {overall_indicators}
    UNION ALL
    SELECT 'top_products', units_rank, description, net_units FROM {top_products}
    UNION ALL
    SELECT 'top_countries', revenue_rank, country, net_revenue FROM {top_countries}
    UNION ALL
    SELECT unnest(['monthly_gross', 'monthly_cancelled', 'monthly_net']), place, year_month,
           unnest([gross_revenue, cancelled_value, net_revenue])
    FROM months
    UNION ALL
    SELECT 'rejections', row_number() OVER (ORDER BY rejected DESC, reason), reason, rejected
    FROM {rejections_all_batches}
)
SELECT card, item_no::INTEGER AS item_no, label, value::DECIMAL(24, 4) AS value FROM items
