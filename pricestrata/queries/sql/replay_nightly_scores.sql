-- Each night's series are built in full, from all bars known by its deadline.
-- uses: bronze_prices, classified_deliveries, sigma_bounds, stream_momentum_scores
WITH nights AS (
    SELECT DISTINCT ticker, date AS night, deadline
    FROM classified_deliveries
    WHERE class = 'on_time' AND date >= DATE '2024-10-31' AND ticker <> 'SPY'
),
versions AS (
    SELECT * EXCLUDE (deadline) FROM classified_deliveries WHERE class IN ('late', 'on_time')
    UNION ALL BY NAME
    FROM bronze_prices
),
known AS (
    SELECT DISTINCT ON (ticker, night, date) ticker, night, date, delivery_id, volume,
           open, high, low, close, adj_close
    FROM nights JOIN versions USING (ticker)
    WHERE date <= night AND (received_at IS NULL OR received_at < deadline)
    ORDER BY received_at DESC NULLS LAST, delivery_id DESC
),
clipped AS (
    SELECT ticker, night, date, delivery_id, volume, column_name,
           CASE WHEN price < lower_bound THEN lower_bound
                WHEN price > upper_bound THEN upper_bound
                ELSE price END AS price
    FROM known UNPIVOT INCLUDE NULLS (price FOR column_name IN (open, high, low, close, adj_close))
    JOIN sigma_bounds USING (column_name)
),
filled AS (
    SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker, night ORDER BY date)
               AS price
    FROM clipped PIVOT (max(price) FOR column_name IN ('open', 'high', 'low', 'close', 'adj_close'))
),
latest AS (
    SELECT *, price / nullif(lag(price, 252) OVER series, 0) - 1 AS momentum_12m,
           (SELECT arg_max(model_id, (saved_at, model_id)) FROM linear_models) AS model_id
    FROM filled
    WINDOW series AS (PARTITION BY ticker, night ORDER BY date)
    QUALIFY date = night
),
scored AS (
    SELECT ticker, date, delivery_id, momentum_12m,
           intercept + open * w_open + high * w_high + low * w_low + close * w_close
           + adj_close * w_adj_close + volume * w_volume + momentum_12m * w_momentum_12m AS total,
           CASE WHEN isfinite(total) THEN total END AS prediction
    FROM latest JOIN linear_models USING (model_id)
)
SELECT scored.* EXCLUDE (total),
       CASE WHEN scored.prediction IS NOT NULL
            THEN row_number() OVER (PARTITION BY date ORDER BY scored.prediction DESC, ticker)
       END AS score_rank,
       live.prediction AS final_prediction
FROM scored JOIN stream_momentum_scores AS live USING (ticker, date)
