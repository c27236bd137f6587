SELECT DISTINCT record_id, chave, received_at, data, valor,
       CASE WHEN day IS NOT NULL THEN 'bad_value' WHEN valor IS NULL OR value IS NOT NULL THEN 'bad_date'
            ELSE 'bad_date_and_value' END AS reason
FROM deliveries
WHERE NOT is_valid
