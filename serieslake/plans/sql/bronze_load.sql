SELECT chave, y.ano, y.file_name,
       if(f.file_name IS NULL, coalesce(a.outcome, 'sem_resposta'), 'existente') AS outcome,
       status_code, nullif(record_count, 0) AS record_count
FROM series_years y
LEFT JOIN bronze_files f ON f.file_name = y.file_name
LEFT JOIN last_answers a ON f.file_name IS NULL AND a.id_serie = y.id_serie AND a.ano = y.ano
