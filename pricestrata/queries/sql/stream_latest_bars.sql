-- uses: classified_deliveries
SELECT DISTINCT ON (ticker, date) ticker, date, delivery_id,
       timezone('UTC', received_at) AS received_at, open, high, low, close, adj_close, volume,
       count(*) OVER (PARTITION BY ticker, date) AS delivery_count
FROM classified_deliveries
WHERE class IN ('late', 'on_time')
ORDER BY received_at DESC, delivery_id DESC
