-- uses: gold_features
SELECT ticker, date, momentum_12m FROM gold_features
