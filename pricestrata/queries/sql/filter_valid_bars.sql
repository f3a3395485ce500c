-- uses: finite_raw_prices
SELECT * FROM finite_raw_prices WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
