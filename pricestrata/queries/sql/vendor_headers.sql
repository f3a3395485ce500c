-- Each download's header, and whether it names every required column exactly once.
-- uses: vendor_lines
SELECT file_id, cells AS header,
       [name FOR name IN required IF NOT list_contains(cells, name)] AS missing,
       list_sort([name FOR name IN cells IF list_contains(required, name)]) = list_sort(required)
           AS is_acceptable
FROM (
    SELECT *, ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'] AS required
    FROM vendor_lines
    WHERE is_header
)
