-- uses: series_returns, benchmark_returns
SELECT date, ticker, fwd_ret AS stock_fwd_ret, spy_fwd_ret,
       fwd_ret - spy_fwd_ret AS excess_return_12m,
       coalesce(excess_return_12m >= 0.02, false)::BIGINT AS hit_2pct
FROM series_returns LEFT JOIN benchmark_returns USING (date)
WHERE ticker <> 'SPY'
