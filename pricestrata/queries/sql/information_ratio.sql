-- uses: portfolio_backtest
SELECT year(month)::INTEGER AS year, count(*) AS month_count,
       12 * avg(active_return) AS annual_active_return,
       sqrt(12) * stddev_samp(active_return) AS tracking_error,
       annual_active_return / nullif(tracking_error, 0) AS information_ratio
FROM portfolio_backtest
GROUP BY year(month)
