-- uses: series_returns
SELECT ticker, date, open, high, low, close, adj_close, volume, momentum_12m
FROM series_returns
WHERE ticker <> 'SPY'
