WITH layout AS (
    SELECT list(column_name) AS found,
           ['date', 'open', 'high', 'low', 'close', 'adj_close', 'volume', 'ticker'] AS wanted
    FROM (DESCRIBE raw_prices)
)
SELECT 'min_rows' AS check_name, count(*) AS observed, 500::BIGINT AS expected,
       observed >= expected AS passed
FROM raw_prices
UNION ALL
SELECT 'ticker_not_null', count(*) - count(ticker) AS nulls, 0, nulls = 0 FROM raw_prices
UNION ALL
SELECT 'exact_columns',
       len([pair FOR pair IN list_zip(found, wanted) IF pair[1] IS DISTINCT FROM pair[2]]) AS wrong,
       0, wrong = 0
FROM layout
