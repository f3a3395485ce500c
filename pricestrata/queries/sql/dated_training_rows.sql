-- The training set with each row's test fold and the day on which its label becomes known.
-- uses: training_set, expanding_folds, series_returns, benchmark_returns
SELECT training_set.*, test_fold, sector, greatest(stock.end_date, market.end_date) AS label_end
FROM training_set
JOIN expanding_folds USING (ticker, date)
JOIN series_returns AS stock USING (ticker, date)
JOIN benchmark_returns AS market USING (date)
LEFT JOIN securities USING (ticker)
