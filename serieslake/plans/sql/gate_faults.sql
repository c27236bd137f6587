WITH failures AS (
    SELECT chave, count(*) AS failed
    FROM series_years ANTI JOIN bronze_files USING (file_name) JOIN last_answers USING (id_serie, ano)
    WHERE outcome = 'erro'
    GROUP BY chave
),
series AS (
    SELECT chave, grupo, chave NOT IN (SELECT chave FROM series_files) AS without_input,
           regra IS NULL OR regra NOT IN ('ultimo', 'repasse') AS unknown_rule, coalesce(failed, 0) AS failed_fetches
    FROM series_registry LEFT JOIN failures USING (chave)
)
SELECT * FROM series WHERE without_input OR unknown_rule OR failed_fetches > 0
