-- uses: ingest_raw_backfill
SELECT * FROM ingest_raw_backfill
