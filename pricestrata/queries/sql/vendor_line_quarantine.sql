-- uses: vendor_bars
SELECT file_id, line_no, ticker, reason, line FROM vendor_bars WHERE reason IS NOT NULL
