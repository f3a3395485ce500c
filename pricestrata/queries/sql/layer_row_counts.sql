-- uses: bronze_prices, silver_prices, gold_features
SELECT layer, ticker, count(*) AS row_count
FROM (
    SELECT 'raw' AS layer, ticker FROM raw_prices
    UNION ALL SELECT 'bronze', ticker FROM bronze_prices
    UNION ALL SELECT 'silver', ticker FROM silver_prices
    UNION ALL SELECT 'gold', ticker FROM gold_features
)
GROUP BY layer, ticker
