SELECT record_id, chave, day AS data, year(day)::INT AS ano, month(day)::INT AS mes, value AS valor, is_valid
FROM deliveries
