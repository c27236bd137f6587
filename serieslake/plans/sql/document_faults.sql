SELECT chave, file_name, pos, data, valor,
       CASE WHEN day IS NOT NULL THEN 'bad_value' WHEN valor IS NULL OR value IS NOT NULL THEN 'bad_date'
            ELSE 'bad_date_and_value' END AS reason
FROM series_files JOIN file_records USING (file_name)
WHERE NOT is_valid
UNION ALL
SELECT chave, file_name, NULL, NULL, NULL, 'corrupt_file'
FROM series_files JOIN files USING (file_name)
WHERE objects IS NULL
