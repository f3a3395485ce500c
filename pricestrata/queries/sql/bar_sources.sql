-- The size, null tickers and column names of each source of bars.
-- uses: ingest_raw_backfill
SELECT 'history' AS source, count(*) AS row_count, count(*) - count(ticker) AS null_tickers,
       (SELECT list(column_name) FROM (DESCRIBE raw_prices)) AS names
FROM raw_prices
UNION ALL
SELECT 'feed', count(*), count(*) - count(ticker),
       (SELECT list(column_name) FROM (DESCRIBE nightly_bars))
FROM nightly_bars
UNION ALL
SELECT 'downloads', count(*), count(*) - count(ticker),
       ['date', 'open', 'high', 'low', 'close', 'adj_close', 'volume', 'ticker']
FROM ingest_raw_backfill
