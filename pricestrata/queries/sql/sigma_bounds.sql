-- uses: bronze_prices
WITH prices AS (
    FROM bronze_prices
    UNPIVOT INCLUDE NULLS (price FOR column_name IN (open, high, low, close, adj_close))
),
bounds AS (
    SELECT column_name, count(price) AS value_count, avg(price) AS mean, stddev_samp(price) AS std,
           mean - 3 * std AS lower_bound, mean + 3 * std AS upper_bound
    FROM prices
    GROUP BY column_name
)
SELECT bounds.*, count(*) FILTER (price < lower_bound) AS clipped_low,
       count(*) FILTER (price > upper_bound) AS clipped_high
FROM prices JOIN bounds USING (column_name)
GROUP BY ALL
