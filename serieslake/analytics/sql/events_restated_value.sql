WITH credible AS (
    SELECT * FROM measurements
    WHERE day <= received_at::DATE
    QUALIFY row_number() OVER (
        PARTITION BY chave, if(chave = 'juro_base', day, last_day(day))
        ORDER BY day DESC, received_at DESC, record_id DESC
    ) = 1
),
rates AS (SELECT day, value FROM credible WHERE chave = 'juro_base' AND value > -100),
prices AS (SELECT last_day(day) AS month_end, value FROM credible WHERE chave = 'precos_geral' AND value > -100),
days AS (SELECT DISTINCT ts::DATE AS event_day FROM events),
factors AS (
    SELECT event_day,
           CASE WHEN event_day >= (SELECT min(day) FROM rates)
                THEN (SELECT product(1 + value / 100) FROM rates WHERE day >= event_day) END AS interest,
           CASE WHEN last_day(event_day) >= (SELECT min(month_end) FROM prices)
                THEN (SELECT product(1 + value / 100) FROM prices WHERE month_end >= event_day) END AS inflation
    FROM days
)
SELECT event_id, ts, value * interest AS with_interest, value * inflation AS in_current_prices
FROM events LEFT JOIN factors ON event_day = ts::DATE
