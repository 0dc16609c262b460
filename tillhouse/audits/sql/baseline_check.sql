-- The expected values are the documented baseline.
WITH counted AS (
    SELECT [count(*), count(*) FILTER (reason = 'DUPLICATA_INTEGRAL'), count(*) FILTER (reason = 'QUANTIDADE_INVALIDA'),
            count(*) FILTER (reason = 'PRECO_UNITARIO_INVALIDO'),
            count(*) FILTER (reason IS NULL AND storable AND is_cancellation),
            count(*) FILTER (reason IS NULL AND storable)] AS actuals
    FROM {judged_lines}
), compared AS (
    SELECT unnest(['linhas_origem', 'duplicatas_integrais', 'quantidade_invalida', 'preco_invalido',
                   'cancelamentos_validos', 'linhas_fato']) AS metric,
           unnest([541909, 5268, 1336, 1176, 9251, 534129])::BIGINT AS expected,
           unnest(actuals) AS actual
    FROM counted
)
SELECT *, actual - expected AS difference, if(actual = expected, 'OK', 'DIVERGENTE') AS status FROM compared
