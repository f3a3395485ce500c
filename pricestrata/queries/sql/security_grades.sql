-- uses: point_in_time_signals, gold_features
WITH signals AS (
    FROM (FROM point_in_time_signals JOIN gold_features USING (ticker, date))
    UNPIVOT INCLUDE NULLS (
        signal FOR name IN (return_on_equity, momentum_12m, guided_growth, macro_growth)
    )
),
scores AS (
    SELECT ticker, date, name,
           CASE WHEN signal IS NULL THEN 0.5
                ELSE (rank() OVER (PARTITION BY date, name ORDER BY signal NULLS LAST) - 1
                      + count(*) OVER (PARTITION BY date, name, signal) / 2)
                     / count(signal) OVER (PARTITION BY date, name) END AS score
    FROM signals
)
SELECT ticker, date,
       max(score) FILTER (name = 'return_on_equity') AS fundamentals_score,
       max(score) FILTER (name = 'momentum_12m') AS technicals_score,
       max(score) FILTER (name = 'guided_growth') AS outlook_score,
       max(score) FILTER (name = 'macro_growth') AS macro_score,
       5 * (0.5 * fundamentals_score + 0.15 * technicals_score + 0.2 * outlook_score
            + 0.15 * macro_score) AS grade
FROM scores
GROUP BY ticker, date
