SELECT response_id, id_serie, ano, status_code, outcome, record_count FROM answers
