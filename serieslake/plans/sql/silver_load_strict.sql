WITH faults AS (
    SELECT chave, count(*) AS faults, min(file_name) AS fault_file, first(pos ORDER BY file_name, pos) AS fault_pos
    FROM series_files JOIN (
        SELECT file_name, pos FROM file_records WHERE NOT is_valid
        UNION ALL
        SELECT file_name, NULL FROM files WHERE objects IS NULL
    ) USING (file_name)
    GROUP BY chave
),
sizes AS (SELECT chave, count(*) AS size FROM file_silver GROUP BY chave),
outcomes AS (
    SELECT *, CASE WHEN chave NOT IN (SELECT chave FROM series_files) THEN 'no_input'
                   WHEN regra IS NULL OR regra NOT IN ('ultimo', 'repasse') THEN 'unknown_rule'
                   WHEN faults > 0 THEN 'failed' ELSE 'written' END AS outcome
    FROM series_registry LEFT JOIN faults USING (chave) LEFT JOIN sizes USING (chave)
)
SELECT chave, outcome, coalesce(faults, 0) AS fault_count, fault_file, fault_pos,
       if(outcome = 'written', coalesce(size, 0), 0) AS silver_rows
FROM outcomes
