-- uses: series_returns
SELECT ticker, date, daily_return,
       CASE WHEN count(daily_return) OVER past_year = 252
            THEN stddev_samp(daily_return) OVER past_year * sqrt(252) END AS volatility_12m,
       CASE WHEN count(price) OVER past_year = 252
            THEN avg(price) OVER past_year END AS average_12m,
       CASE WHEN count(price) OVER past_year = 252 AND max(price) OVER past_year > 0
            THEN price / max(price) OVER past_year - 1 END AS drawdown_12m
FROM (
    SELECT *, price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY date), 0) - 1
               AS daily_return
    FROM series_returns
    WHERE ticker <> 'SPY'
)
WINDOW past_year AS (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING)
