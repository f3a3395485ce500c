-- uses: gold_labels
WITH cleaned AS (
    SELECT DISTINCT ON (sector, date) sector, date,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS known
    FROM sector_prices
    WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    ORDER BY volume DESC, open, high, low, close, known NULLS LAST
),
filled AS (
    SELECT *, last_value(known IGNORE NULLS) OVER (PARTITION BY sector ORDER BY date) AS price
    FROM cleaned
),
funds AS (
    SELECT sector, date,
           lead(price, 252) OVER (PARTITION BY sector ORDER BY date) / nullif(price, 0) - 1
               AS sector_fwd_ret
    FROM filled
)
SELECT ticker, date, sector, stock_fwd_ret, sector_fwd_ret,
       stock_fwd_ret - sector_fwd_ret AS sector_excess, (sector_excess >= 0.02)::BIGINT AS hit
FROM gold_labels LEFT JOIN securities USING (ticker) LEFT JOIN funds USING (sector, date)
