WITH pairs AS (
    SELECT chave, ano, file_name, response_id
    FROM series_years JOIN files f USING (file_name) JOIN answers a USING (id_serie, ano)
    WHERE f.record_count IS NOT NULL AND a.record_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chave, ano ORDER BY requested_at DESC, response_id DESC) = 1
),
bronze AS (
    SELECT chave, ano, day, last(value ORDER BY pos) AS bronze_value
    FROM pairs JOIN file_records USING (file_name) WHERE is_valid GROUP BY ALL
),
service AS (
    SELECT chave, ano, day, last(value ORDER BY pos) AS service_value
    FROM pairs JOIN answer_records USING (response_id) WHERE is_valid GROUP BY ALL
)
SELECT chave, ano, day AS data,
       CASE WHEN service.day IS NULL THEN 'only_bronze' WHEN bronze.day IS NULL THEN 'only_service'
            WHEN bronze_value IS DISTINCT FROM service_value THEN 'changed' END AS difference,
       bronze_value, service_value
FROM bronze FULL JOIN service USING (chave, ano, day)
WHERE difference IS NOT NULL
