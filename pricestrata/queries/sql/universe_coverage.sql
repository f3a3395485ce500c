-- uses: bronze_prices
SELECT ticker, count(date) AS bar_count, min(date) AS first_date, max(date) AS last_date,
       CASE WHEN count(securities.ticker) = 0 THEN 'unlisted'
            WHEN count(date) = 0 THEN 'no_bars'
            WHEN max(date) + 7 < (SELECT max(date) FROM bronze_prices) THEN 'stale'
            WHEN count(date) < 505 THEN 'short'
            ELSE 'ready' END AS status
FROM bronze_prices FULL JOIN securities USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
