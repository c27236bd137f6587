SELECT rate.chave AS rate_chave, price.chave AS price_chave, (price.month_no - rate.month_no)::INT AS lag_months,
       count(*) AS month_count,
       CASE WHEN min(rate.value) < max(rate.value) AND min(price.value) < max(price.value)
            THEN corr(rate.value, price.value) END AS correlation
FROM monthly_values rate
JOIN monthly_values price ON price.grupo = rate.grupo AND price.month_no BETWEEN rate.month_no AND rate.month_no + 12
WHERE rate.regra = 'ultimo' AND price.regra = 'repasse'
GROUP BY rate_chave, price_chave, lag_months
HAVING month_count >= 24
