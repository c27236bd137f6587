SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(earlier) AS window_start, count(*) AS call_count,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS error_count,
       count(*) FILTER (status_code IS NULL) AS unanswered_count,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM calls, unnest([0, 15, 30, 45]) shifts(earlier)
GROUP BY window_start
