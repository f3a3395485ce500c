-- uses: merged_returns, gold_labels
SELECT ticker, date, end_date, stock_fwd_ret, spy_fwd_ret, excess_return_12m, hit_2pct
FROM merged_returns
ANTI JOIN (FROM gold_labels WHERE excess_return_12m IS NOT NULL) USING (ticker, date)
WHERE bounds = 'frozen' AND excess_return_12m IS NOT NULL
