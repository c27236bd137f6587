SELECT chave, silver_day AS data, ano, mes, value AS valor_mensal, upper(chave) AS indicador FROM delivery_silver
