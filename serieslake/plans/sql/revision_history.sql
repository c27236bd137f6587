WITH marked AS (
    SELECT *, row_number() OVER arrival = 1 OR value IS DISTINCT FROM lag(value) OVER arrival AS starts
    FROM (SELECT DISTINCT * FROM deliveries WHERE is_valid)
    WINDOW arrival AS (PARTITION BY chave, day ORDER BY received_at, record_id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY chave, day ORDER BY received_at, record_id)::INT AS version_no
    FROM marked
)
SELECT chave, day AS data, version_no, first(value) AS valor, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY chave, day ORDER BY version_no) AS valid_to, count(*) AS deliveries
FROM numbered
GROUP BY chave, day, version_no
