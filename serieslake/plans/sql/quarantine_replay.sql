WITH replayed AS (
    SELECT chave, value, if(regra = 'ultimo', date_trunc('month', day)::DATE, day) AS silver_day
    FROM (SELECT * FROM deliveries WHERE is_valid UNION ALL BY NAME SELECT * FROM corrected_deliveries)
    JOIN series_registry USING (chave)
    WHERE regra IN ('ultimo', 'repasse')
    QUALIFY row_number() OVER (PARTITION BY chave, silver_day ORDER BY day DESC, received_at DESC, record_id DESC) = 1
)
SELECT chave, silver_day AS data, replayed.value AS valor_mensal,
       if(stored.record_id IS NULL, 'inserted', 'updated') AS change_type
FROM replayed LEFT JOIN delivery_silver stored USING (chave, silver_day)
WHERE stored.record_id IS NULL OR stored.value IS DISTINCT FROM replayed.value
