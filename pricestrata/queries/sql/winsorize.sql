-- uses: silver_prices
SELECT * EXCLUDE (valid_from, valid_to) FROM silver_prices
