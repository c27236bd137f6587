WITH stored AS (
    SELECT * FROM ruled_deliveries WHERE received_at < TIMESTAMP '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY chave, silver_day ORDER BY day DESC, received_at DESC, record_id DESC) = 1
)
SELECT chave, silver_day AS data, merged.value AS valor_mensal,
       CASE WHEN stored.record_id IS NULL THEN 'inserted'
            WHEN stored.value IS DISTINCT FROM merged.value THEN 'updated' ELSE 'unchanged' END AS change_type
FROM delivery_silver merged LEFT JOIN stored USING (chave, silver_day)
