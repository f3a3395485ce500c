-- uses: finite_raw_prices, ingest_raw_backfill
WITH ranges AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date
    FROM ingest_raw_backfill
    GROUP BY ticker
)
SELECT *, false AS is_fresh
FROM finite_raw_prices AS stored
ANTI JOIN ranges ON stored.ticker = ranges.ticker AND date BETWEEN first_date AND last_date
UNION ALL
SELECT *, true FROM ingest_raw_backfill
