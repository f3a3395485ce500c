-- uses: bronze_prices
SELECT * FROM bronze_prices ORDER BY ticker NULLS LAST, date
