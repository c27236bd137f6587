SELECT chave, ano, mes, value AS valor_mensal, upper(chave) AS indicador FROM delivery_silver WHERE regra = 'ultimo'
