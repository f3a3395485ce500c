-- uses: gold_features, gold_labels
SELECT gold_features.*, excess_return_12m, hit_2pct
FROM gold_features JOIN gold_labels USING (ticker, date)
