WITH
calls AS NOT MATERIALIZED (SELECT DISTINCT * FROM api_responses),

-- The objects of each file and answer; null unless the text is one JSON array of objects.
payloads AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
                THEN json_extract(parsed, '$[*]') END AS objects
    FROM (
        SELECT *, CASE WHEN json_valid(text) THEN text ELSE 'null' END AS parsed
        FROM (
            SELECT 'file' AS source, file_name, content AS text FROM bronze_files
            UNION ALL BY NAME
            SELECT 'answer' AS source, response_id, body AS text FROM calls
        )
    )
),
files AS NOT MATERIALIZED (
    SELECT f.*, objects, len(objects) AS record_count
    FROM bronze_files f JOIN payloads p ON p.source = 'file' AND p.file_name = f.file_name
),
answers AS NOT MATERIALIZED (
    SELECT c.*, objects,
           CASE WHEN status_code = 200 THEN len(objects) END AS record_count,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'erro'
                WHEN objects IS NULL THEN 'corrompido'
                WHEN len(objects) = 0 THEN 'vazio'
                ELSE 'gravado' END AS outcome
    FROM calls c JOIN payloads p ON p.source = 'answer' AND p.response_id = c.response_id
),
last_answers AS NOT MATERIALIZED (
    SELECT * FROM answers
    QUALIFY row_number() OVER (PARTITION BY id_serie, ano ORDER BY requested_at DESC, response_id DESC) = 1
),
last_good_answers AS NOT MATERIALIZED (
    SELECT * FROM answers WHERE outcome = 'gravado'
    QUALIFY row_number() OVER (PARTITION BY id_serie, ano ORDER BY requested_at DESC, response_id DESC) = 1
),

-- Records from all three sources, with their text read as `day` and `value`.
all_records AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(data, '\d{2}/\d{2}/\d{4}') AND NOT ends_with(data, '0000')
                THEN try_strptime(data, '%d/%m/%Y')::DATE END AS day,
           CASE WHEN regexp_full_match(valor, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*')
                THEN try_cast(regexp_replace(valor, '[dDfF]', '') AS DOUBLE)
                WHEN regexp_full_match(valor, '(?i)\s*(nan|[+-]?inf(inity)?)\s*')
                THEN try_cast(valor AS DOUBLE) END AS value,
           day IS NOT NULL AND (valor IS NULL OR value IS NOT NULL) AS is_valid
    FROM (
        SELECT 'delivery' AS source, * FROM bronze_records
        UNION ALL BY NAME
        SELECT source, file_name, response_id, pos::INT AS pos, object ->> 'data' AS data, object ->> 'valor' AS valor
        FROM (
            SELECT source, file_name, response_id, unnest(objects) AS object, unnest(range(len(objects))) AS pos
            FROM payloads
        )
    )
),
deliveries AS NOT MATERIALIZED (
    SELECT record_id, chave, received_at, data, valor, day, value, is_valid FROM all_records WHERE source = 'delivery'
),
file_records AS NOT MATERIALIZED (
    SELECT file_name, pos, data, valor, day, value, is_valid FROM all_records WHERE source = 'file'
),
answer_records AS NOT MATERIALIZED (
    SELECT response_id, pos, data, valor, day, value, is_valid FROM all_records WHERE source = 'answer'
),

-- The invalid deliveries that read as a day and a value once other common spellings are allowed.
corrected_deliveries AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT record_id, chave, received_at, data, valor,
               CASE WHEN regexp_full_match(data, '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)( \d\d:\d\d(:\d\d)?)?')
                     AND NOT contains(data, '0000')
                    THEN try_strptime(split_part(data, ' ', 1), ['%d/%m/%Y', '%Y-%m-%d'])::DATE END AS day,
               CASE WHEN regexp_full_match(valor, '[+−-]?\d+([.,]\d+)?( ?%)?')
                    THEN translate(valor, '−,% ', '-.')::DOUBLE ELSE deliveries.value END AS value
        FROM deliveries
        WHERE NOT is_valid
    )
    WHERE day IS NOT NULL AND (valor IS NULL OR value IS NOT NULL)
),

-- The files that each series should have, and those that it reads.
series_years AS NOT MATERIALIZED (
    SELECT s.*, year::INT AS ano, prefixo_arquivo || year || '.json' AS file_name
    FROM series_registry s, range(2015, 2027) years(year)
),
series_files AS NOT MATERIALIZED (
    SELECT s.*, file_name
    FROM series_registry s
    JOIN bronze_files ON ends_with(file_name, '.json') AND starts_with(file_name[:-6], prefixo_arquivo)
),

-- Silver from the files as they stand, in long form.
file_silver AS NOT MATERIALIZED (
    SELECT chave, regra, file_name, value, if(regra = 'ultimo', date_trunc('month', day)::DATE, day) AS silver_day
    FROM series_files JOIN file_records USING (file_name)
    WHERE is_valid AND regra IN ('ultimo', 'repasse')
    QUALIFY regra = 'repasse'
         OR row_number() OVER (PARTITION BY chave, silver_day ORDER BY day DESC, file_name DESC, pos DESC) = 1
),

-- What a load adds to bronze, and what the series read afterwards.
new_files AS NOT MATERIALIZED (
    SELECT file_name, response_id, record_count
    FROM series_years ANTI JOIN bronze_files USING (file_name) JOIN last_answers USING (id_serie, ano)
    WHERE outcome = 'gravado'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY chave) = 1
),
loaded_files AS NOT MATERIALIZED (
    SELECT * FROM series_files
    UNION ALL
    SELECT s.*, file_name FROM series_registry s JOIN new_files ON starts_with(file_name[:-6], prefixo_arquivo)
),
loaded_silver AS NOT MATERIALIZED (
    SELECT chave, nome_tabela_pg, regra, grupo, day, file_name, pos, if(isfinite(value), value, NULL) AS served_value
    FROM loaded_files JOIN (
        SELECT file_name, pos, day, value, is_valid FROM file_records
        UNION ALL
        SELECT file_name, pos, day, value, is_valid FROM new_files JOIN answer_records USING (response_id)
    ) USING (file_name)
    WHERE is_valid AND regra IN ('ultimo', 'repasse')
    QUALIFY regra = 'repasse'
         OR row_number() OVER (PARTITION BY chave, last_day(day) ORDER BY day DESC, file_name DESC, pos DESC) = 1
),

-- The valid deliveries of the series with a known rule, and the one that wins each silver row.
ruled_deliveries AS NOT MATERIALIZED (
    SELECT *, year(day)::INT AS ano, month(day)::INT AS mes, if(isfinite(value), value, NULL) AS served_value,
           if(regra = 'ultimo', date_trunc('month', day)::DATE, day) AS silver_day
    FROM deliveries JOIN series_registry USING (chave)
    WHERE is_valid AND regra IN ('ultimo', 'repasse')
),
delivery_silver AS NOT MATERIALIZED (
    SELECT * FROM ruled_deliveries
    QUALIFY row_number() OVER (PARTITION BY chave, silver_day ORDER BY day DESC, received_at DESC, record_id DESC) = 1
),

-- Finite values within the load period: all of them, the last per day, and the last per month.
measurements AS NOT MATERIALIZED (
    SELECT chave, regra, grupo, day, value, received_at, record_id,
           year(day)::INT AS ano, month(day)::INT AS mes, year(day) * 12 + month(day) - 1 AS month_no
    FROM deliveries LEFT JOIN series_registry USING (chave)
    WHERE year(day) BETWEEN 2015 AND 2026 AND isfinite(value)
),
observations AS NOT MATERIALIZED (
    SELECT * FROM measurements
    QUALIFY row_number() OVER (PARTITION BY chave, day ORDER BY received_at DESC, record_id DESC) = 1
),
monthly_values AS NOT MATERIALIZED (
    SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY chave, month_no ORDER BY day DESC) = 1
),

calendar AS NOT MATERIALIZED (
    SELECT moment::DATE AS day FROM range(DATE '2015-01-01', DATE '2027-01-01', INTERVAL 1 DAY) days(moment)
),
business_calendar AS NOT MATERIALIZED (
    SELECT day FROM calendar WHERE isodow(day) <= 5 AND day NOT IN (SELECT dia FROM holidays)
)
