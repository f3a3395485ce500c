-- uses: gold_labels
SELECT ticker, count(*) AS label_count, sum(hit_2pct)::BIGINT AS hit_count,
       hit_count / label_count AS hit_rate, avg(excess_return_12m) AS mean_excess,
       min(date) AS first_date, max(date) AS last_date
FROM gold_labels
WHERE excess_return_12m IS NOT NULL
GROUP BY ticker
