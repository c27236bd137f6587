WITH filed AS (
    SELECT chave, day, true AS is_filed, last(value ORDER BY file_name, pos) AS filed_value
    FROM series_files JOIN file_records USING (file_name) WHERE is_valid GROUP BY chave, day
),
delivered AS (
    SELECT chave, day, true AS is_delivered, last(value ORDER BY received_at, record_id) AS delivered_value
    FROM deliveries WHERE is_valid GROUP BY chave, day
),
dates AS (SELECT * FROM filed FULL JOIN delivered USING (chave, day))
SELECT chave,
       count(*) FILTER (is_filed AND is_delivered AND filed_value IS NOT DISTINCT FROM delivered_value) AS equal_dates,
       count(*) FILTER (is_filed AND is_delivered AND filed_value IS DISTINCT FROM delivered_value) AS differing_dates,
       count(is_filed) FILTER (is_delivered IS NULL) AS only_filed,
       count(is_delivered) FILTER (is_filed IS NULL) AS only_delivered
FROM series_registry LEFT JOIN dates USING (chave)
GROUP BY chave
