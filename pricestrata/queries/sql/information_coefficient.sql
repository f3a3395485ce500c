-- uses: training_set, score_linear
SELECT date, count(*) AS n_tickers,
       nullif(corr(predicted, realised), 'NaN'::DOUBLE) AS rank_correlation
FROM (
    SELECT date,
           rank() OVER (PARTITION BY date ORDER BY prediction)
               + (count(*) OVER (PARTITION BY date, prediction) - 1) / 2 AS predicted,
           rank() OVER (PARTITION BY date ORDER BY excess_return_12m)
               + (count(*) OVER (PARTITION BY date, excess_return_12m) - 1) / 2 AS realised
    FROM training_set JOIN score_linear USING (ticker, date)
)
GROUP BY date
