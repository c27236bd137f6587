WITH prices AS (SELECT * FROM monthly_values WHERE regra = 'repasse'),
trends AS (
    SELECT p.chave, p.ano, p.mes, p.value,
           CASE WHEN count(*) = 13 THEN sum(near.value / if(abs(near.month_no - p.month_no) = 6, 24, 12)) END AS trend
    FROM prices p JOIN prices near ON near.chave = p.chave AND abs(near.month_no - p.month_no) <= 6
    GROUP BY p.chave, p.ano, p.mes, p.value
),
effects AS (SELECT chave, mes, avg(value - trend) AS effect FROM trends GROUP BY ALL),
centres AS (SELECT chave, avg(effect) AS centre FROM effects GROUP BY chave HAVING count(effect) = 12)
SELECT chave, ano, mes, value AS valor_mensal, trend, effect - centre AS seasonal, value - seasonal AS adjusted
FROM trends JOIN effects USING (chave, mes) JOIN centres USING (chave)
