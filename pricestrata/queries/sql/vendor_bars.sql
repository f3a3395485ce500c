-- The data lines below an acceptable header, each as a bar or with the reason why it is none.
-- uses: vendor_lines, vendor_headers
WITH named AS (
    SELECT *, cells[list_position(header, 'Date')] AS day,
           [cells[list_position(header, name)]
            FOR name IN ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']] AS texts,
           [CASE WHEN text NOT IN ('', 'null', 'NaN') THEN text END FOR text IN texts] AS numbers
    FROM vendor_lines JOIN vendor_headers USING (file_id)
    WHERE is_acceptable AND NOT is_header
)
SELECT file_id, line_no, try_cast(day AS DATE) AS date,
       try_cast(numbers[1] AS DOUBLE) AS open, try_cast(numbers[2] AS DOUBLE) AS high,
       try_cast(numbers[3] AS DOUBLE) AS low, try_cast(numbers[4] AS DOUBLE) AS close,
       try_cast(numbers[5] AS DOUBLE) AS adj_close,
       try_cast(round_even(try_cast(numbers[6] AS DOUBLE), 0) AS BIGINT) AS volume,
       ticker, line,
       CASE WHEN len(cells) <> len(header) THEN 'cell_count'
            WHEN NOT regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
                 OR try_cast(day AS DATE) IS NULL OR day LIKE '0000%' THEN 'bad_date'
            WHEN len([n FOR n IN numbers IF NOT regexp_full_match(n, '-?\d{1,15}(\.\d+)?')]) > 0
                 THEN 'bad_number'
       END AS reason
FROM named
