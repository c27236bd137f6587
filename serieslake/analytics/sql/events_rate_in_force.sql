WITH known AS (
    SELECT DISTINCT received_at,
           max({'day': day, 'received_at': received_at, 'record_id': record_id, 'rate': value})
               OVER (ORDER BY received_at) AS quote
    FROM deliveries
    WHERE chave = 'juro_base' AND day <= received_at::DATE AND isfinite(value)
)
SELECT event_id, ts, quote.day AS rate_date, quote.rate AS rate, value * quote.rate / 100 AS day_interest
FROM events ASOF LEFT JOIN known ON ts >= received_at
