WITH months AS (
    SELECT chave, count(DISTINCT day) AS days FROM deliveries WHERE is_valid GROUP BY chave, year(day), month(day)
),
cadences AS (SELECT chave, count(*) AS month_count, count(*) FILTER (days > 1) AS daily_months FROM months GROUP BY 1)
SELECT chave, regra, if(daily_months > month_count / 2, 'ultimo', 'repasse') AS fitting_rule, month_count, daily_months
FROM series_registry JOIN cadences USING (chave)
WHERE month_count >= 3 AND regra IS DISTINCT FROM fitting_rule
