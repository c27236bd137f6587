SELECT chave, 'unknown_rule' AS problem, 0 AS other_count, NULL AS other_chave
FROM series_registry
WHERE regra IS NULL OR regra NOT IN ('ultimo', 'repasse')
UNION ALL
SELECT own.chave, problem, count(*), min(other.chave)
FROM series_registry own, series_registry other,
     unnest(['shared_id', 'shared_table', 'prefix_overlap']) problems(problem)
WHERE own.chave <> other.chave
  AND CASE problem WHEN 'shared_id' THEN other.id_serie = own.id_serie
                   WHEN 'shared_table' THEN other.nome_tabela_pg = own.nome_tabela_pg
                   ELSE starts_with(other.prefixo_arquivo, own.prefixo_arquivo) END
GROUP BY own.chave, problem
