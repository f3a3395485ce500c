-- uses: gold_labels
SELECT ticker, date, excess_return_12m FROM gold_labels
