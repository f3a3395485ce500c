-- uses: series_returns
WITH horizons AS (
    SELECT ticker, date, horizon,
           price / nullif(lag(price, horizon) OVER series, 0) - 1 AS momentum,
           lead(price, horizon) OVER series / nullif(price, 0) - 1 AS stock_fwd_ret
    FROM (SELECT *, unnest([21, 63, 126, 252]) AS horizon FROM series_returns)
    WINDOW series AS (PARTITION BY ticker, horizon ORDER BY date)
),
market AS (SELECT date, horizon, stock_fwd_ret AS spy_fwd_ret FROM horizons WHERE ticker = 'SPY')
SELECT *, stock_fwd_ret - spy_fwd_ret AS excess_return, (excess_return >= 0.02)::BIGINT AS hit
FROM horizons LEFT JOIN market USING (date, horizon)
WHERE ticker <> 'SPY'
