-- uses: silver_prices
SELECT ticker, date, adj_close, ticker = 'SPY' AS is_benchmark
FROM silver_prices
WHERE ticker IS NOT NULL
