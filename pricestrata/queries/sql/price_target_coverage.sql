-- uses: score_linear, series_returns, bronze_prices
WITH later AS (
    SELECT ticker, date, close, adj_close,
           lead(adj_close, 252) OVER (PARTITION BY ticker ORDER BY date) AS later_adj_close
    FROM bronze_prices
),
targets AS (
    SELECT year(date)::INTEGER AS year, close, prediction, close * later_adj_close / adj_close AS price
    FROM score_linear JOIN later USING (ticker, date)
    WHERE prediction IS NOT NULL AND adj_close > 0 AND later_adj_close > 0
),
residuals AS (
    SELECT year(end_date) AS completed_in, fwd_ret - prediction AS residual
    FROM score_linear JOIN series_returns USING (ticker, date)
    WHERE residual IS NOT NULL
),
bands AS (
    SELECT year, len(sorted) AS n, sorted[(n + 9) // 10] AS residual_low,
           sorted[(9 * n + 9) // 10] AS residual_high
    FROM (
        SELECT year, list(residual ORDER BY residual) AS sorted
        FROM (SELECT DISTINCT year FROM targets) JOIN residuals ON completed_in < year
        GROUP BY year
    )
),
counted AS (
    SELECT year, count(*) AS total, n, residual_low, residual_high,
           count(*) FILTER (price < close * (1 + prediction + residual_low)) AS below,
           count(*) FILTER (price > close * (1 + prediction + residual_high)) AS above
    FROM targets LEFT JOIN bands USING (year)
    GROUP BY ALL
)
SELECT year, total AS target_count, coalesce(n, 0) AS history_count, residual_low, residual_high,
       if(n > 0, below, NULL) AS below_count, if(n > 0, total - below - above, NULL) AS inside_count,
       if(n > 0, above, NULL) AS above_count, inside_count / total AS coverage
FROM counted
