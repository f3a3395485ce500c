-- uses: drop_incomplete, score_linear
SELECT ticker, date, excess_return_12m, prediction
FROM drop_incomplete JOIN score_linear USING (ticker, date)
