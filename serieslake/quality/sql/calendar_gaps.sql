WITH periods AS (
    SELECT 'ultimo' AS regra, day AS period FROM business_calendar
    UNION ALL
    SELECT 'repasse', day FROM calendar WHERE dayofmonth(day) = 1
),
covered AS (
    SELECT chave, regra, period AS covered_at, lead(period) OVER (PARTITION BY chave ORDER BY period) AS covered_next
    FROM (SELECT DISTINCT chave, regra, if(regra = 'ultimo', day, make_date(ano, mes, 1)) AS period FROM measurements)
    JOIN periods USING (regra, period)
)
SELECT chave, min(period) AS gap_start, max(period) AS gap_end, count(*)::INT AS missing_periods
FROM covered JOIN periods ON periods.regra = covered.regra AND period > covered_at AND period < covered_next
GROUP BY chave, covered_at
