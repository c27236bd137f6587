SELECT chave, ano, '01/01/' || ano AS data_inicial, '31/12/' || ano AS data_final,
       'https://series.example/serie/' || id_serie || '/dados?formato=json&dataInicial=' || data_inicial
           || '&dataFinal=' || data_final AS url,
       file_name
FROM series_years
