-- uses: merged_returns
SELECT ticker, date, adj_close, momentum_12m, prediction
FROM merged_returns
WHERE bounds = 'frozen' AND origin <> 'kept'
