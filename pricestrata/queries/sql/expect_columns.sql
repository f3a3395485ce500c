-- uses: bar_sources
SELECT source, row_count, 'exact_columns' AS check_name,
       len([pair FOR pair IN list_zip(
           names, ['date', 'open', 'high', 'low', 'close', 'adj_close', 'volume', 'ticker']
       ) IF pair[1] IS DISTINCT FROM pair[2]]) AS observed,
       0::BIGINT AS expected, observed = expected AS passed
FROM bar_sources
