SELECT chave, row_number() OVER (PARTITION BY chave ORDER BY silver_day)::INT AS row_no,
       silver_day AS data, value AS valor_mensal
FROM delivery_silver
QUALIFY row_no <= 20
