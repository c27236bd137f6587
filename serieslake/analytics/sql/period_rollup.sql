SELECT chave, grain, date_trunc(grain, day)::DATE AS period_start, count(*) AS day_count,
       arg_min(value, day) AS open_value, arg_max(value, day) AS close_value,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM observations, unnest(['month', 'quarter', 'year']) grains(grain)
WHERE regra = 'ultimo'
GROUP BY ALL
