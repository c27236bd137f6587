SELECT day AS data, value AS valor_mensal, upper(chave) AS indicador FROM ruled_deliveries WHERE regra = 'repasse'
