-- uses: bronze_prices, stream_latest_bars
SELECT ticker, date, open, high, low, close, adj_close, volume,
       NULL::BIGINT AS delivery_id, 'kept' AS origin
FROM bronze_prices ANTI JOIN stream_latest_bars USING (ticker, date)
UNION ALL
SELECT ticker, date, open, high, low, close, adj_close, volume, delivery_id,
       if(was_stored, 'updated', 'inserted')
FROM stream_latest_bars
LEFT JOIN (SELECT ticker, date, true AS was_stored FROM bronze_prices) USING (ticker, date)
