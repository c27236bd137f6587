SELECT vintage, chave, ano, mes, value AS valor_mensal, day AS source_date
FROM ruled_deliveries
JOIN (SELECT make_date(year, 1, 1) AS vintage FROM range(2016, 2027) years(year)) ON received_at < vintage
WHERE regra = 'ultimo'
QUALIFY row_number() OVER (
    PARTITION BY vintage, chave, ano, mes ORDER BY day DESC, received_at DESC, record_id DESC
) = 1
