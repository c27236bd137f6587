WITH objects AS (SELECT id_serie, requested_at, unnest(objects) AS object FROM answers WHERE outcome = 'gravado'),
fields AS (
    SELECT id_serie, requested_at, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind
    FROM objects
),
named AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
                   ELSE 'number' END AS json_type
    FROM fields
)
SELECT field_name, json_type, count(*) AS record_count, count(DISTINCT id_serie) AS series_count,
       min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at,
       field_name IN ('data', 'valor') AND json_type IN ('string', 'null') AS expected
FROM named
GROUP BY field_name, json_type
