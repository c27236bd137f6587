SELECT chave, year(day)::INT AS ano, month(day)::INT AS mes,
       max(day) AS source_date, last(value ORDER BY day, file_name, pos) AS valor_mensal,
       last(day ORDER BY file_name, pos) AS last_written_date, last(value ORDER BY file_name, pos) AS last_written_value
FROM series_files JOIN file_records USING (file_name)
WHERE is_valid AND regra = 'ultimo'
GROUP BY chave, ano, mes
HAVING valor_mensal IS DISTINCT FROM last_written_value
