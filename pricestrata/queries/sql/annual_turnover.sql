-- uses: monthly_picks
WITH rebalances AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS earlier
    FROM (SELECT DISTINCT month FROM monthly_picks)
    QUALIFY earlier IS NOT NULL
),
bought AS (SELECT month, ticker, weight FROM rebalances JOIN monthly_picks USING (month)),
held AS (
    SELECT rebalances.month, ticker, weight
    FROM rebalances JOIN monthly_picks ON monthly_picks.month = earlier
)
SELECT year(month)::INTEGER AS year, count(DISTINCT month) AS rebalance_count,
       count(*) - count(held.weight) AS entries, count(*) - count(bought.weight) AS exits,
       sum(abs(coalesce(bought.weight, 0) - coalesce(held.weight, 0))) / 2 AS turnover
FROM bought FULL JOIN held USING (month, ticker)
GROUP BY ALL
