SELECT chave, ano,
       CASE WHEN content = '' THEN 'blank' WHEN content[1] = '[' THEN 'cut_off' ELSE 'not_an_array' END AS damage,
       response_id IS NOT NULL AS repaired, response_id, a.record_count
FROM series_years JOIN files f USING (file_name) LEFT JOIN last_good_answers a USING (id_serie, ano)
WHERE f.objects IS NULL
