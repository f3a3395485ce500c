-- uses: benchmark_returns
SELECT date, spy_fwd_ret FROM benchmark_returns
