-- uses: security_grades, gold_labels
SELECT year(date)::INTEGER AS year, floor(round(grade, 9))::INTEGER AS grade_band,
       count(*) AS n_rows, avg(excess_return_12m) AS mean_excess, avg(hit_2pct) AS hit_rate
FROM security_grades JOIN gold_labels USING (ticker, date)
WHERE excess_return_12m IS NOT NULL
GROUP BY ALL
