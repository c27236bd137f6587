-- Walk backwards from every end; keys that are never reached lead into a loop.
WITH RECURSIVE resolved AS (
    SELECT chave, if(sucessora IS NULL, 'closed', 'continued') AS outcome, coalesce(sucessora, chave) AS final_chave,
           (sucessora IS NOT NULL)::INT AS hops
    FROM series_links
    WHERE sucessora IS NULL OR sucessora NOT IN (SELECT chave FROM series_links)
    UNION ALL
    SELECT link.chave, outcome, final_chave, hops + 1
    FROM series_links link JOIN resolved ON link.sucessora = resolved.chave
)
SELECT chave, coalesce(outcome, 'loop') AS outcome, final_chave, hops,
       coalesce(final_chave IN (SELECT chave FROM series_registry), false) AS registered
FROM series_links LEFT JOIN resolved USING (chave)
