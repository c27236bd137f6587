SELECT y.chave, count(*) AS day_count,
       regr_slope(y.value, x.value) AS slope, regr_intercept(y.value, x.value) AS intercept,
       CASE WHEN min(y.value) < max(y.value) THEN corr(y.value, x.value) ** 2 END AS r_squared
FROM observations y JOIN observations x USING (day)
WHERE x.chave = 'juro_base' AND y.chave <> 'juro_base' AND y.regra = 'ultimo'
GROUP BY y.chave
HAVING day_count >= 10 AND min(x.value) < max(x.value)
