SELECT failure.response_id, failure.id_serie, failure.ano, failure.requested_at, retry.response_id AS recovery_id,
       (epoch_us(retry.requested_at) - epoch_us(failure.requested_at)) // 1000000 AS wait_seconds
FROM calls failure
LEFT JOIN calls retry
       ON retry.status_code = 200 AND retry.id_serie = failure.id_serie AND retry.ano = failure.ano
      AND retry.requested_at BETWEEN failure.requested_at AND failure.requested_at + INTERVAL 24 HOUR
WHERE failure.status_code IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY failure.response_id ORDER BY retry.requested_at, retry.response_id) = 1
