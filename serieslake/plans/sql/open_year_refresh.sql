SELECT chave, y.ano, a.response_id,
       f.record_count AS records_before, coalesce(a.record_count, f.record_count) AS records_after,
       (
           SELECT count(DISTINCT data) FROM answer_records fresh
           WHERE fresh.response_id = a.response_id
             AND NOT EXISTS (SELECT 1 FROM file_records old WHERE old.file_name = f.file_name AND old.data = fresh.data)
       ) AS new_dates
FROM series_years y
JOIN files f ON f.file_name = y.file_name AND f.modified_at < make_date(y.ano + 1, 1, 1)
LEFT JOIN last_good_answers a ON a.id_serie = y.id_serie AND a.ano = y.ano AND a.requested_at > f.modified_at
