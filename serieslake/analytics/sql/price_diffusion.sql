SELECT ano, mes, count(*) AS series_count, avg((value > 0)::INT) AS rising_share, median(value) AS median_value,
       list_avg(list(value ORDER BY value)[series_count // 5 + 1 : series_count - series_count // 5]) AS trimmed_mean
FROM monthly_values
WHERE regra = 'repasse'
GROUP BY ano, mes
