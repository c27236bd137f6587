WITH prices AS (SELECT * FROM monthly_values WHERE regra = 'repasse' AND value > -100)
SELECT p.chave, p.ano, p.mes,
       100 * product(1 + other.value / 100) FILTER (other.month_no <= p.month_no) AS index_level,
       coalesce(product(1 + other.value / 100) FILTER (other.month_no > p.month_no), 1) AS correction_factor,
       (p.month_no - min(other.month_no) - count(*) FILTER (other.month_no < p.month_no))::INT AS missing_months
FROM prices p JOIN prices other USING (chave)
GROUP BY p.chave, p.ano, p.mes, p.month_no
