-- uses: bar_sources
SELECT source, row_count, 'ticker_not_null' AS check_name,
       null_tickers AS observed,
       0::BIGINT AS expected, observed = expected AS passed
FROM bar_sources
