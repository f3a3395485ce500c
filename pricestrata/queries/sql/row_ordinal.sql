-- uses: gold_features
SELECT row_number() OVER (ORDER BY ticker, date) - 1 AS ordinal, ticker, date FROM gold_features
