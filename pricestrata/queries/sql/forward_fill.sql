-- uses: forward_fill_prices
SELECT ticker, date, filled_price FROM forward_fill_prices WHERE ticker <> 'SPY'
