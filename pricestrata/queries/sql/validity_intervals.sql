-- uses: silver_prices
SELECT ticker, valid_from, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS valid_to,
       open, high, low, close, adj_close, volume
FROM silver_prices
