-- uses: vendor_bars
SELECT * EXCLUDE (line, reason)
FROM vendor_bars SEMI JOIN securities USING (ticker)
WHERE reason IS NULL AND date >= DATE '2013-01-01'
