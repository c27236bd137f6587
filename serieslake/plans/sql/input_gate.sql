SELECT chave, count(file_name) AS file_count, coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes,
       max(modified_at) AS newest_at, file_count > 0 AS ok
FROM series_registry LEFT JOIN series_files USING (chave) LEFT JOIN bronze_files USING (file_name)
GROUP BY chave
