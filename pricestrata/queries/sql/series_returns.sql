-- Every silver bar with its filled price and its trailing and forward twelve-month return.
-- uses: silver_prices
SELECT *, price / nullif(lag(price, 252) OVER series, 0) - 1 AS momentum_12m,
       lead(price, 252) OVER series / nullif(price, 0) - 1 AS fwd_ret,
       lead(date, 252) OVER series AS end_date
FROM (
    SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS price
    FROM silver_prices
)
WINDOW series AS (PARTITION BY ticker ORDER BY date)
