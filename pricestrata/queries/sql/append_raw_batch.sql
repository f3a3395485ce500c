-- uses: ingest_raw_backfill
SELECT ticker, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after, max(date) AS last_date
FROM (
    SELECT ticker, date, false AS is_new FROM raw_prices
    UNION ALL
    SELECT ticker, date, true FROM ingest_raw_backfill
)
GROUP BY ticker
