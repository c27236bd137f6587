SELECT chave, count(*) AS row_count, max(received_at) AS last_received_at,
       (
           SELECT if(count(*) = 1, min(s.chave), NULL)
           FROM series_registry s WHERE lower(trim(s.chave)) = lower(trim(r.chave))
       ) AS likely_chave
FROM bronze_records r ANTI JOIN series_registry USING (chave)
GROUP BY chave
