-- uses: classified_deliveries
WITH openers AS (
    SELECT *, timezone('UTC', received_at) AS known_from,
           (open, high, low, close, adj_close, volume) AS content
    FROM classified_deliveries
    WHERE class IN ('late', 'on_time')
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY ticker, date ORDER BY received_at, delivery_id)
)
SELECT ticker, date, (row_number() OVER bar)::INTEGER AS version, delivery_id, known_from,
       lead(known_from) OVER bar AS known_to, open, high, low, close, adj_close, volume
FROM openers
WINDOW bar AS (PARTITION BY ticker, date ORDER BY received_at, delivery_id)
