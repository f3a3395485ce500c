-- uses: monthly_picks, bronze_prices
WITH prices AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(adj_close, date) AS price
    FROM bronze_prices
    WHERE adj_close > 0
    GROUP BY ALL
),
changes AS (
    SELECT later.ticker, later.month, later.price / earlier.price - 1 AS change
    FROM prices AS later JOIN prices AS earlier
        ON later.ticker = earlier.ticker AND later.month = earlier.month + INTERVAL 1 MONTH
),
held AS (
    SELECT changes.month, count(*) AS holdings, avg(change) AS portfolio_return
    FROM monthly_picks AS picks JOIN changes
        ON picks.ticker = changes.ticker AND changes.month = picks.month + INTERVAL 1 MONTH
    GROUP BY changes.month
)
SELECT held.*, change AS benchmark_return, portfolio_return - change AS active_return,
       product(1 + portfolio_return) OVER (ORDER BY month) AS growth
FROM held JOIN changes USING (month)
WHERE ticker = 'SPY'
