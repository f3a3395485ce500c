-- uses: vendor_bars
SELECT date, open, high, low, close, adj_close, volume, ticker FROM vendor_bars WHERE reason IS NULL
