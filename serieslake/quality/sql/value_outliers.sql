WITH medians AS (SELECT chave, ano, median(value) AS year_median FROM observations GROUP BY ALL HAVING count(*) >= 8),
spreads AS (
    SELECT chave, ano, year_median, median(abs(value - year_median)) AS year_mad
    FROM observations JOIN medians USING (chave, ano) GROUP BY ALL HAVING year_mad >= 1e-9
)
SELECT chave, day AS data, value AS valor, year_median, year_mad, (value - year_median) / (1.4826 * year_mad) AS score
FROM observations JOIN spreads USING (chave, ano)
WHERE abs(score) > 6
