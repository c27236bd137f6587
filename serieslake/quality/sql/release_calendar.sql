WITH releases AS (
    SELECT chave, last_day(day) AS month_end, min(received_at)::DATE AS released_on
    FROM measurements
    WHERE regra = 'repasse' AND day <= received_at::DATE
    GROUP BY chave, month_end
    QUALIFY row_number() OVER (PARTITION BY chave ORDER BY month_end DESC) <= 12
)
SELECT chave, arg_max(released_on, month_end) AS last_released_on,
       ceil(median(released_on - month_end))::INT AS usual_delay_days,
       max(month_end) + 1 AS next_month, last_day(next_month) + usual_delay_days AS expected_on
FROM releases
GROUP BY chave
