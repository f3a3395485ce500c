-- The merged bars with returns, labels and predictions, under 'frozen' and under 'fresh' bounds.
-- uses: nightly_upsert, sigma_bounds, stream_sigma_bounds
WITH bounds AS (
    SELECT 'frozen' AS bounds, column_name, lower_bound, upper_bound FROM sigma_bounds
    UNION ALL
    SELECT 'fresh', column_name, lower_bound, upper_bound FROM stream_sigma_bounds
),
prices AS (
    FROM nightly_upsert
    UNPIVOT INCLUDE NULLS (price FOR column_name IN (open, high, low, close, adj_close))
),
clipped AS (
    SELECT bounds.bounds, ticker, date, volume, origin, column_name,
           CASE WHEN price < lower_bound THEN lower_bound
                WHEN price > upper_bound THEN upper_bound
                ELSE price END AS price
    FROM prices JOIN bounds USING (column_name)
),
filled AS (
    SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY bounds, ticker ORDER BY date)
               AS price
    FROM clipped PIVOT (max(price) FOR column_name IN ('open', 'high', 'low', 'close', 'adj_close'))
),
returned AS (
    SELECT *, price / nullif(lag(price, 252) OVER series, 0) - 1 AS momentum_12m,
           lead(price, 252) OVER series / nullif(price, 0) - 1 AS stock_fwd_ret,
           lead(date, 252) OVER series AS end_date,
           (SELECT arg_max(model_id, (saved_at, model_id)) FROM linear_models) AS model_id
    FROM filled
    WINDOW series AS (PARTITION BY bounds, ticker ORDER BY date)
),
market AS (SELECT bounds, date, stock_fwd_ret AS spy_fwd_ret FROM returned WHERE ticker = 'SPY')
SELECT *, stock_fwd_ret - spy_fwd_ret AS excess_return_12m,
       coalesce(excess_return_12m >= 0.02, false)::BIGINT AS hit_2pct,
       intercept + open * w_open + high * w_high + low * w_low + close * w_close
       + adj_close * w_adj_close + volume * w_volume + momentum_12m * w_momentum_12m AS total,
       CASE WHEN isfinite(total) THEN total END AS prediction
FROM returned JOIN linear_models USING (model_id) LEFT JOIN market USING (bounds, date)
WHERE ticker <> 'SPY'
