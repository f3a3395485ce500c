-- uses: bronze_prices
WITH bars AS (
    SELECT ticker, venue, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM bronze_prices JOIN securities USING (ticker)
),
days AS (SELECT DISTINCT venue, date AS day FROM bars)
SELECT ticker, venue, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM (SELECT *, unnest(range(date + 1, next_date, INTERVAL 1 DAY))::DATE AS day FROM bars)
JOIN days USING (venue, day)
GROUP BY ticker, venue, date
