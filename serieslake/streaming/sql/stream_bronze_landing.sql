SELECT chave, ano, response_id, requested_at, record_count
FROM series_years JOIN last_good_answers USING (id_serie, ano)
