-- uses: series_returns
SELECT date, end_date, fwd_ret AS spy_fwd_ret FROM series_returns WHERE ticker = 'SPY'
