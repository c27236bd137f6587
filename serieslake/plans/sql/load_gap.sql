SELECT chave, ano, id_serie, if(modified_at IS NULL, 'missing', 'reopened') AS reason, modified_at AS landed_at
FROM series_years LEFT JOIN bronze_files USING (file_name)
WHERE modified_at IS NULL OR ano >= 2026
