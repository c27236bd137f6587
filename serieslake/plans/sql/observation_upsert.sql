SELECT chave, day AS data, value AS valor, record_id,
       min(received_at) OVER (PARTITION BY chave, day) AS first_seen_at, received_at AS updated_at
FROM deliveries
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY chave, day ORDER BY received_at DESC, record_id DESC) = 1
