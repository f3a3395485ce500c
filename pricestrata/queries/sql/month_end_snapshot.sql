-- uses: silver_prices
WITH months AS (
    SELECT ticker, last_day(unnest(generate_series(
               date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH
           ))) AS month_end
    FROM silver_prices
    GROUP BY ticker
)
SELECT months.ticker, month_end, date AS bar_date, (month_end - date)::INTEGER AS age_days,
       close, adj_close, volume
FROM months ASOF JOIN silver_prices ON months.ticker = silver_prices.ticker AND month_end >= date
