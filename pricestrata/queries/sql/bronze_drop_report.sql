-- uses: finite_raw_prices
SELECT ticker, count(*) AS raw_rows,
       count(*) FILTER (class = 'volume') AS bad_volume_rows,
       count(*) FILTER (class = 'price') AS bad_price_rows,
       count(*) FILTER (class = 'valid') - count(DISTINCT date) FILTER (class = 'valid')
           AS duplicate_rows,
       count(DISTINCT date) FILTER (class = 'valid') AS bronze_rows
FROM (
    SELECT *, CASE WHEN volume IS NULL OR volume <= 0 THEN 'volume'
                   WHEN open > 0 AND high > 0 AND low > 0 AND close > 0 THEN 'valid'
                   ELSE 'price' END AS class
    FROM finite_raw_prices
)
GROUP BY ticker
