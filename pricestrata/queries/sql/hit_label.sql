-- uses: gold_labels
SELECT ticker, date, hit_2pct FROM gold_labels
