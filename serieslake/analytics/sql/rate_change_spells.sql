WITH placed AS (
    SELECT chave, day, value,
           row_number() OVER (PARTITION BY chave ORDER BY day)
               - row_number() OVER (PARTITION BY chave, value ORDER BY day) AS run
    FROM observations WHERE regra = 'ultimo'
)
SELECT chave, min(day) AS start_date, max(day) AS end_date, count(*) AS day_count, value AS valor,
       lag(value) OVER (PARTITION BY chave ORDER BY min(day)) AS previous_value,
       CASE WHEN value > previous_value THEN 'up' WHEN value < previous_value THEN 'down' END AS direction
FROM placed
GROUP BY chave, value, run
