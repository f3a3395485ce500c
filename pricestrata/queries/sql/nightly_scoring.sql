-- uses: merged_returns, stream_latest_bars
SELECT *, CASE WHEN prediction IS NOT NULL
               THEN row_number() OVER (ORDER BY prediction DESC NULLS LAST, ticker)
          END AS score_rank
FROM (
    SELECT DISTINCT ON (ticker) ticker, date, model_id, momentum_12m, prediction
    FROM merged_returns SEMI JOIN stream_latest_bars USING (ticker)
    WHERE bounds = 'fresh'
    ORDER BY date DESC
)
