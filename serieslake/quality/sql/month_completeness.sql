SELECT chave, ano, mes, value AS valor_mensal, day AS source_date,
       (SELECT count(*) FROM business_calendar b WHERE date_trunc('month', b.day) = s.silver_day)::INT AS business_days,
       (
           SELECT count(DISTINCT r.day) FROM ruled_deliveries r JOIN business_calendar USING (day)
           WHERE r.chave = s.chave AND r.silver_day = s.silver_day
       )::INT AS covered_days,
       NOT EXISTS (
           SELECT 1 FROM business_calendar b WHERE date_trunc('month', b.day) = s.silver_day AND b.day > s.day
       ) AS is_closed
FROM delivery_silver s
WHERE regra = 'ultimo' AND ano BETWEEN 2015 AND 2026
