-- uses: monthly_picks, sector_excess_labels
SELECT year(month)::INTEGER AS year, count(*) AS pick_count, count(sector_excess) AS labelled_count,
       avg(sector_excess) AS alpha, avg(hit) AS hit_rate
FROM monthly_picks JOIN sector_excess_labels USING (ticker, date)
GROUP BY ALL
