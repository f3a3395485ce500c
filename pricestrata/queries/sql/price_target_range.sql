-- uses: score_linear, gold_labels, bronze_prices
WITH errors AS (
    SELECT list(stock_fwd_ret - prediction ORDER BY stock_fwd_ret - prediction) AS sorted
    FROM score_linear JOIN gold_labels USING (ticker, date)
    WHERE stock_fwd_ret - prediction IS NOT NULL
),
latest AS (
    SELECT DISTINCT ON (ticker) ticker, date, close, prediction,
           (SELECT [sorted[(tenths * len(sorted) + 9) // 10] FOR tenths IN [1, 5, 9]] FROM errors)
               AS band
    FROM score_linear JOIN bronze_prices USING (ticker, date)
    WHERE prediction IS NOT NULL
    ORDER BY date DESC
)
SELECT ticker, date, close, prediction,
       targets[1] AS target_low, targets[2] AS target_mid, targets[3] AS target_high
FROM (
    SELECT *, [greatest(close * (1 + prediction + error), 0) FOR error IN band IF error IS NOT NULL]
               AS targets
    FROM latest
)
