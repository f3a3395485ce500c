-- uses: series_returns
SELECT ticker, date, end_date, fwd_ret AS stock_fwd_ret FROM series_returns WHERE ticker <> 'SPY'
