SELECT file_name[-9:-6]::INT AS ano,
       count(DISTINCT file_name) AS file_count,
       count(DISTINCT file_name) FILTER (f.record_count IS NULL) AS corrupt_files,
       count(pos) AS record_count,
       count(pos) FILTER (valor IS NULL) AS null_values,
       count(DISTINCT data) AS date_texts
FROM files f LEFT JOIN file_records USING (file_name)
WHERE regexp_matches(file_name, '\d{4}\.json$')
GROUP BY ano
