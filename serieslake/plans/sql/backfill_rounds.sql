WITH tries AS (
    SELECT id_serie, ano, response_id, record_count, outcome = 'gravado' AS good,
           row_number() OVER (PARTITION BY id_serie, ano ORDER BY requested_at, response_id) AS attempt
    FROM answers
)
SELECT chave, ano,
       coalesce(min(attempt) FILTER (good), count(attempt)) AS attempts,
       coalesce(bool_or(good), false) AS landed,
       arg_min(response_id, attempt) FILTER (good) AS response_id,
       arg_min(record_count, attempt) FILTER (good) AS record_count
FROM series_years ANTI JOIN bronze_files USING (file_name) LEFT JOIN tries USING (id_serie, ano)
GROUP BY chave, ano
