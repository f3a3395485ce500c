-- uses: bronze_prices
SELECT *, date AS valid_from, NULL::DATE AS valid_to FROM bronze_prices
