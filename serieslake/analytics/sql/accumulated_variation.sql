WITH prices AS (SELECT * FROM monthly_values WHERE regra = 'repasse' AND value > -100)
SELECT p.chave, p.ano, p.mes, p.value AS valor_mensal,
       CASE WHEN count(*) FILTER (past.ano = p.ano) = p.mes
            THEN product(1 + past.value / 100) FILTER (past.ano = p.ano) END AS factor_ytd,
       CASE WHEN count(*) = 12 THEN product(1 + past.value / 100) END AS factor_12m
FROM prices p JOIN prices past ON past.chave = p.chave AND past.month_no BETWEEN p.month_no - 11 AND p.month_no
GROUP BY p.chave, p.ano, p.mes, p.value
