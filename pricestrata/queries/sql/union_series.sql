-- uses: finite_raw_prices, ingest_raw_backfill, finite_feed_bars
FROM finite_raw_prices UNION ALL FROM ingest_raw_backfill UNION ALL FROM finite_feed_bars
