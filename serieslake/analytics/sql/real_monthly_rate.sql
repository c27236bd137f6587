WITH factors AS (
    SELECT chave, regra, grupo, ano, mes,
           product(1 + value / 100) AS compounded, arg_max(1 + value / 100, day) AS closing
    FROM observations WHERE value > -100 GROUP BY ALL
)
SELECT rate.chave AS rate_chave, price.chave AS price_chave, ano, mes,
       rate.compounded AS nominal_factor, price.closing AS price_factor, rate.compounded / price.closing AS real_factor
FROM factors rate JOIN factors price USING (grupo, ano, mes)
WHERE rate.regra = 'ultimo' AND price.regra = 'repasse'
