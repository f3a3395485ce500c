-- Every non-empty line of every download, split into cells.
SELECT file_id, ticker, line_no::INTEGER AS line_no, line, string_split(line, ',') AS cells,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header
FROM (
    SELECT file_id, ticker, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, ticker, regexp_split_to_array(body, '\r?\n') AS lines FROM vendor_files)
)
WHERE line <> ''
