SELECT record_id, chave, received_at, data, valor, year(received_at)::INT AS arrival_year FROM bronze_records
