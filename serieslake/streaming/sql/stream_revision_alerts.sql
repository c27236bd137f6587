SELECT chave, day AS data, count(DISTINCT value) AS value_count,
       first(value ORDER BY received_at, record_id) AS original_value,
       last(value ORDER BY received_at, record_id) AS current_value, max(received_at) AS last_received_at
FROM measurements
GROUP BY chave, day
HAVING value_count > 1
