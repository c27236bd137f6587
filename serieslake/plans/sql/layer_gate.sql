WITH failures AS (
    SELECT chave, count(*) AS failed
    FROM series_years ANTI JOIN bronze_files USING (file_name) JOIN last_answers USING (id_serie, ano)
    WHERE outcome = 'erro'
    GROUP BY chave
)
SELECT grupo, count(*) AS series_count,
       count(*) FILTER (chave NOT IN (SELECT chave FROM series_files)) AS without_input,
       count(*) FILTER (regra IS NULL OR regra NOT IN ('ultimo', 'repasse')) AS unknown_rules,
       coalesce(sum(failed), 0)::BIGINT AS failed_fetches,
       without_input + unknown_rules = 0 AS ok, ok AND failed_fetches = 0 AS ok_strict
FROM series_registry LEFT JOIN failures USING (chave)
GROUP BY grupo
