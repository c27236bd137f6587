WITH marked AS (
    SELECT id_serie, ano, date_trunc('hour', requested_at) AS hour_start,
           status_code IS NULL OR status_code = 429 OR status_code >= 500 AS failed
    FROM calls
),
down AS (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
    FROM marked GROUP BY hour_start HAVING 2 * count(*) FILTER (failed) > count(*)
)
SELECT min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS call_count, count(*) FILTER (failed) AS failure_count,
       count(DISTINCT (id_serie, ano)) FILTER (failed) AS requests_hit
FROM marked JOIN down USING (hour_start)
GROUP BY run
