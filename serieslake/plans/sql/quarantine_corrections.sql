SELECT record_id, chave, data AS delivered_data, valor AS delivered_valor, day AS data, value AS valor
FROM corrected_deliveries
