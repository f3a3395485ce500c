-- uses: bronze_prices
WITH prices AS (
    FROM bronze_prices
    UNPIVOT INCLUDE NULLS (price FOR name IN (open, high, low, close, adj_close))
),
measured AS (
    SELECT *, avg(price) OVER history AS mean, 3 * stddev_samp(price) OVER history AS reach
    FROM prices
    WINDOW history AS (PARTITION BY name)
),
clipped AS (
    SELECT ticker, date, volume, name,
           CASE WHEN price < mean - reach THEN mean - reach
                WHEN price > mean + reach THEN mean + reach
                ELSE price END AS price
    FROM measured
)
SELECT date, open, high, low, close, adj_close, volume, ticker,
       date AS valid_from, NULL::DATE AS valid_to
FROM clipped PIVOT (max(price) FOR name IN ('open', 'high', 'low', 'close', 'adj_close'))
