WITH months AS (
    SELECT chave, ano, mes, last(value ORDER BY day, received_at, record_id) AS value FROM ruled_deliveries GROUP BY ALL
)
SELECT chave, ano, upper(chave) AS indicador,
       max(value) FILTER (mes = 1) AS m01, max(value) FILTER (mes = 2) AS m02,
       max(value) FILTER (mes = 3) AS m03, max(value) FILTER (mes = 4) AS m04,
       max(value) FILTER (mes = 5) AS m05, max(value) FILTER (mes = 6) AS m06,
       max(value) FILTER (mes = 7) AS m07, max(value) FILTER (mes = 8) AS m08,
       max(value) FILTER (mes = 9) AS m09, max(value) FILTER (mes = 10) AS m10,
       max(value) FILTER (mes = 11) AS m11, max(value) FILTER (mes = 12) AS m12,
       count(*)::INT AS month_count
FROM months
GROUP BY chave, ano
