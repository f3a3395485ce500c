-- uses: nightly_upsert
SELECT column_name, count(price) AS value_count, avg(price) AS mean, stddev_samp(price) AS std,
       mean - 3 * std AS lower_bound, mean + 3 * std AS upper_bound
FROM nightly_upsert
UNPIVOT INCLUDE NULLS (price FOR column_name IN (open, high, low, close, adj_close))
GROUP BY column_name
