-- uses: bronze_prices
WITH RECURSIVE prices AS (
    SELECT column_name, price
    FROM bronze_prices UNPIVOT (price FOR column_name IN (open, high, low, close, adj_close))
),
passes AS (
    SELECT column_name, 1 AS pass_count, count(*) AS kept_count, 0::BIGINT AS removed_count,
           avg(price) AS mean, stddev_samp(price) AS std, min(price) AS low, max(price) AS high
    FROM prices
    GROUP BY column_name
    UNION ALL
    SELECT column_name, pass_count + 1, count(*), removed_count + kept_count - count(*),
           avg(price), stddev_samp(price), min(price), max(price)
    FROM passes JOIN prices USING (column_name)
    WHERE price BETWEEN low AND high AND price BETWEEN mean - 3 * std AND mean + 3 * std
    GROUP BY column_name, pass_count, kept_count, removed_count
    HAVING count(*) < kept_count
)
SELECT DISTINCT ON (column_name) * EXCLUDE (low, high),
       mean - 3 * std AS lower_bound, mean + 3 * std AS upper_bound
FROM passes
ORDER BY pass_count DESC
