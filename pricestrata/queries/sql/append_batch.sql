-- uses: finite_raw_prices, finite_feed_bars
FROM finite_raw_prices UNION ALL FROM finite_feed_bars
