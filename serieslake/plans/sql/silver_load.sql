SELECT chave, upper(chave) AS indicador, silver_day AS data, value AS valor_mensal FROM file_silver
