-- uses: gold_labels
SELECT ticker, date, stock_fwd_ret, spy_fwd_ret FROM gold_labels
