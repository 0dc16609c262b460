WITH latest AS {last_successful_run},
rejects AS (SELECT reason FROM rejected_rows SEMI JOIN latest USING (batch_id))
SELECT m.*
FROM latest POSITIONAL JOIN {overall_indicators}, LATERAL (VALUES
    (10, 'Lines in the source', rows_source::DECIMAL(24, 4), 'linhas'),
    (20, 'Lines staged', rows_staged, 'linhas'),
    (30, 'Source lines without a customer', (SELECT count(*) FROM {stage_sheet} WHERE customer_id IS NULL), 'linhas'),
    (40, 'Duplicates removed', (SELECT count(*) FROM rejects WHERE reason = 'DUPLICATA_INTEGRAL'), 'linhas'),
    (50, 'Rejected for their quantity', (SELECT count(*) FROM rejects WHERE reason = 'QUANTIDADE_INVALIDA'), 'linhas'),
    (60, 'Rejected for their price', (SELECT count(*) FROM rejects WHERE reason = 'PRECO_UNITARIO_INVALIDO'), 'linhas'),
    (70, 'Rejected in all', rows_rejected, 'linhas'),
    (80, 'Share of the source rejected', coalesce(quotient(100 * rows_rejected, rows_source), 0)::DECIMAL(24, 4),
        'percentual'),
    (90, 'Facts stored', fact_rows, 'linhas'),
    (100, 'Cancellations among the facts', cancellation_lines, 'linhas'),
    (110, 'Units sold', units_sold, 'unidades'),
    (120, 'Gross revenue', gross_revenue, 'GBP'),
    (130, 'Cancelled value', cancelled_value, 'GBP'),
    (140, 'Net revenue', net_revenue, 'GBP'),
    (150, 'Average ticket', average_ticket, 'GBP por invoice'),
    (160, 'Cancellation rate', cancellation_rate_pct, 'percentual')
) AS m (metric_no, metric, value, unit)
WHERE batch_id IS NOT NULL
