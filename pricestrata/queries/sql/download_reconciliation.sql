-- uses: bronze_prices, ingest_raw_backfill
WITH fresh AS (
    SELECT DISTINCT ON (ticker, date) *
    FROM ingest_raw_backfill
    WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
    ORDER BY volume DESC, open, high, low, close, adj_close NULLS LAST
),
ranges AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM fresh GROUP BY ticker
),
kept AS (
    SELECT bronze_prices.*
    FROM bronze_prices JOIN ranges USING (ticker)
    WHERE date BETWEEN first_date AND last_date
)
SELECT ticker, date,
       CASE WHEN fresh.close IS NULL THEN 'only_stored'
            WHEN kept.close IS NULL THEN 'only_fresh'
            ELSE 'changed' END AS difference,
       kept.close AS stored_close, fresh.close AS fresh_close,
       kept.adj_close AS stored_adj_close, fresh.adj_close AS fresh_adj_close,
       kept.volume AS stored_volume, fresh.volume AS fresh_volume
FROM kept FULL JOIN fresh USING (ticker, date)
WHERE (kept.open, kept.high, kept.low, kept.close, kept.adj_close, kept.volume) IS DISTINCT FROM
      (fresh.open, fresh.high, fresh.low, fresh.close, fresh.adj_close, fresh.volume)
