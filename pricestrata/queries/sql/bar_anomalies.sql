-- uses: bronze_prices
WITH tested AS (
    SELECT ticker, date, close, adj_close,
           high < low AS high_below_low,
           open > high OR close > high OR open < low OR close < low AS outside_range,
           adj_close IS NULL AS adj_close_missing,
           adj_close <= 0 AS adj_close_not_positive,
           close NOT BETWEEN lag(close) OVER series / 2 AND lag(close) OVER series * 2 AS price_jump
    FROM bronze_prices
    WHERE ticker IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, anomaly, close, adj_close
FROM (UNPIVOT tested ON * EXCLUDE (ticker, date, close, adj_close) INTO NAME anomaly VALUE shows)
WHERE shows
