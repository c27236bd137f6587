SELECT chave, ano, mes, count(*) AS day_count, product(1 + value / 100) AS month_factor,
       pow(month_factor, 252 / day_count) AS annual_factor
FROM observations
WHERE regra = 'ultimo' AND value > -100
GROUP BY chave, ano, mes
