WITH changes AS (
    SELECT chave, day, value, value - lag(value) OVER (PARTITION BY chave ORDER BY day) AS day_change
    FROM observations WHERE regra = 'ultimo'
)
SELECT chave, day AS data, value AS valor, day_change,
       CASE WHEN count(value) OVER recent = 21 THEN avg(value) OVER recent END AS mean_21,
       CASE WHEN count(day_change) OVER recent = 21 THEN stddev_samp(day_change) OVER recent END AS volatility_21
FROM changes
WINDOW recent AS (PARTITION BY chave ORDER BY day ROWS 20 PRECEDING)
