SELECT chave, chave IN (SELECT chave FROM series_registry) AS registered,
       count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       count(DISTINCT record_id) FILTER (day IS NULL) AS bad_dates,
       count(DISTINCT record_id) FILTER (valor IS NULL) AS null_values,
       count(DISTINCT record_id) FILTER (valor IS NOT NULL AND value IS NULL) AS bad_values,
       count(DISTINCT day) AS date_count, min(day) AS first_date, max(day) AS last_date,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM deliveries
GROUP BY chave
