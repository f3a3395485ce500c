-- uses: bronze_prices
SELECT * FROM bronze_prices
