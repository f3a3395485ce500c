-- uses: silver_prices
SELECT bars.ticker, bars.date, bars.adj_close, known.adj_close AS filled_price,
       known.date AS source_date
FROM silver_prices AS bars
ASOF LEFT JOIN (FROM silver_prices WHERE adj_close IS NOT NULL) AS known
    ON bars.ticker = known.ticker AND bars.date >= known.date
WHERE bars.ticker IS NOT NULL
