WITH days AS (
    SELECT chave, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS data
    FROM observations WHERE regra = 'ultimo' GROUP BY chave
)
SELECT days.chave, data, value AS valor, day AS source_date, (data - day)::INT AS age_days
FROM days ASOF JOIN observations o ON o.chave = days.chave AND days.data >= o.day
