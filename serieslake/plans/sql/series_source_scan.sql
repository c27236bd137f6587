SELECT chave, ano, pos, data, valor
FROM series_years JOIN last_answers USING (id_serie, ano) JOIN answer_records USING (response_id)
WHERE status_code = 200
