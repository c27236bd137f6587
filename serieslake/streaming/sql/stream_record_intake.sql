SELECT chave, CASE WHEN grupo IS NULL THEN 'unregistered' WHEN is_valid THEN 'accepted' ELSE 'rejected' END AS route,
       count(DISTINCT record_id) AS record_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM deliveries LEFT JOIN series_registry USING (chave)
GROUP BY chave, route
