-- uses: monthly_picks, bronze_prices, base_currency_prices
WITH prices AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(price, date) AS price
    FROM (
        SELECT ticker, date, adj_close_base AS price FROM base_currency_prices WHERE ticker <> 'SPY'
        UNION ALL
        SELECT ticker, date, adj_close FROM bronze_prices WHERE ticker = 'SPY'
    )
    WHERE price > 0
    GROUP BY ALL
),
changes AS (
    SELECT later.ticker, later.month, later.price / earlier.price - 1 AS change
    FROM prices AS later JOIN prices AS earlier
        ON later.ticker = earlier.ticker AND later.month = earlier.month + INTERVAL 1 MONTH
),
held AS (
    SELECT own.*, market.change AS benchmark_return, dense_rank() OVER (ORDER BY own.month) AS step,
           1 / count(*) OVER (PARTITION BY own.month) AS weight
    FROM monthly_picks AS picks
    JOIN changes AS own ON picks.ticker = own.ticker AND own.month = picks.month + INTERVAL 1 MONTH
    JOIN changes AS market ON market.ticker = 'SPY' AND market.month = own.month
),
months AS (
    SELECT step, month, benchmark_return, count(*) AS holdings, avg(change) AS gross_return
    FROM held
    GROUP BY ALL
),
trades AS (
    SELECT months.month, ticker, coalesce(held.weight, 0) - coalesce(previous.weight, 0) AS move
    FROM held
    FULL JOIN (SELECT ticker, step + 1 AS step, weight FROM held) AS previous USING (ticker, step)
    JOIN months USING (step)
    WHERE move <> 0
),
priced AS (
    SELECT month, ticker, abs(move) AS size,
           arg_max(if(move > 0, buy_bps, sell_bps), (valid_from, cost_id)) AS bps
    FROM trades
    JOIN securities USING (ticker)
    LEFT JOIN trading_costs AS tariff ON tariff.venue = securities.venue AND valid_from <= month
        AND isfinite(buy_bps) AND isfinite(sell_bps) AND buy_bps >= 0 AND sell_bps >= 0
    GROUP BY ALL
),
costed AS (
    SELECT month, holdings, gross_return, benchmark_return, coalesce(sum(size), 0) AS traded,
           coalesce(sum(size * bps / 10000), 0) AS cost, count(size) - count(bps) AS uncosted_trades
    FROM months LEFT JOIN priced USING (month)
    GROUP BY ALL
)
SELECT * EXCLUDE (benchmark_return), gross_return - cost AS net_return, benchmark_return,
       net_return - benchmark_return AS active_return,
       product(1 + net_return) OVER (ORDER BY month) AS growth
FROM costed
