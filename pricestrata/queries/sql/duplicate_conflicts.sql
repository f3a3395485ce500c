-- uses: filter_valid_bars
SELECT ticker, date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       min(close) AS min_close, max(close) AS max_close,
       min(volume) AS min_volume, max(volume) AS max_volume
FROM filter_valid_bars
GROUP BY ticker, date
HAVING versions > 1
