WITH lines AS {judged_lines},
steps (step_no, reason) AS (
    VALUES (1, 'ERRO_CONVERSAO_TIPO'), (2, 'DUPLICATA_INTEGRAL'), (3, 'QUANTIDADE_INVALIDA'),
           (4, 'PRECO_UNITARIO_INVALIDO')
), counted AS (
    SELECT step_no, reason, (SELECT count(*) FROM lines) AS staged, count(line_seq) AS rejected,
           sum(count(line_seq)) OVER (ORDER BY step_no)::BIGINT AS gone,
           count(line_seq) FILTER (step_no > 1 AND coalesce(price, 0) <= 0) AS also_bad_price
    FROM steps LEFT JOIN lines USING (reason)
    GROUP BY step_no, reason
)
SELECT step_no, reason, staged - gone + rejected AS lines_in, rejected, staged - gone AS lines_out,
       coalesce(quotient(100 * rejected, staged), 0)::DECIMAL(9, 4) AS rejected_pct, also_bad_price
FROM counted
