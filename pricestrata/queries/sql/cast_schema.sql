-- uses: finite_raw_prices
SELECT * FROM finite_raw_prices
