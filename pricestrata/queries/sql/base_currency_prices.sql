-- uses: bronze_prices
WITH bars AS (FROM bronze_prices JOIN securities USING (ticker)),
rates AS (SELECT DISTINCT * FROM fx_rates WHERE isfinite(rate) AND rate > 0),
priced AS (
    SELECT ticker, bars.date, bars.currency, close, adj_close,
           if(bars.currency = 'QDL', 1, rates.rate) AS rate,
           if(bars.currency = 'QDL', bars.date, rates.date) AS rate_date
    FROM bars ASOF LEFT JOIN rates ON bars.currency = rates.currency AND bars.date >= rates.date
)
SELECT * EXCLUDE (close, adj_close), close / rate AS close_base, adj_close / rate AS adj_close_base
FROM priced
