WITH numbered AS (
    SELECT id_serie, ano, body, row_number() OVER (PARTITION BY id_serie, ano, body) > 1 AS is_repeat
    FROM calls
    WHERE status_code = 200 AND body IS NOT NULL
)
SELECT id_serie, ano, count(*) AS answered_calls, count(*) FILTER (is_repeat) AS redundant_calls,
       (sum(strlen(body)) FILTER (is_repeat))::BIGINT AS redundant_bytes
FROM numbered
GROUP BY id_serie, ano
HAVING redundant_calls > 0
