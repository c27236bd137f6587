WITH newest AS (
    SELECT chave, max(day) AS last_date, max(received_at) AS last_received_at,
           (DATE '2026-08-19' - last_date)::INT AS age_days
    FROM deliveries
    WHERE received_at < TIMESTAMP '2026-08-19' AND day < DATE '2026-08-19' AND isfinite(value)
    GROUP BY chave
)
SELECT chave, last_date, last_received_at, age_days,
       CASE WHEN chave IN (SELECT chave FROM series_links) THEN 'retired' WHEN last_date IS NULL THEN 'never'
            WHEN age_days > if(regra = 'ultimo', 7, 80) THEN 'overdue' ELSE 'fresh' END AS freshness
FROM series_registry LEFT JOIN newest USING (chave)
