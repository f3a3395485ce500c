-- uses: gold_features
SELECT * EXCLUDE (ticker, date) FROM gold_features
