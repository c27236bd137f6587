WITH RECURSIVE family AS (
    SELECT chave AS heir, chave AS member, 0 AS hops
    FROM series_registry
    WHERE chave NOT IN (SELECT chave FROM series_links) AND chave IN (SELECT sucessora FROM series_links)
    UNION ALL
    SELECT heir, chave, hops + 1 FROM family JOIN series_links ON sucessora = member
)
SELECT heir AS chave, ano, mes, value AS valor_mensal, member AS source_chave, hops
FROM family JOIN monthly_values m ON m.chave = member
QUALIFY row_number() OVER (PARTITION BY heir, month_no ORDER BY hops, member) = 1
