-- uses: filter_valid_bars
SELECT DISTINCT ON (ticker, date) *
FROM filter_valid_bars
ORDER BY volume DESC, open, high, low, close, adj_close NULLS LAST
