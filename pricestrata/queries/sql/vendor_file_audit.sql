-- uses: vendor_lines, vendor_headers, vendor_bars
WITH files AS (
    SELECT file_id, ticker,
           CASE WHEN header IS NULL THEN 'empty'
                WHEN NOT is_acceptable THEN 'bad_header'
                WHEN ticker NOT IN (SELECT ticker FROM securities) THEN 'unlisted'
                ELSE 'loaded' END AS status,
           CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END
               AS missing_columns
    FROM vendor_files LEFT JOIN vendor_headers USING (file_id)
),
sizes AS (SELECT file_id, count(*) - 1 AS data_lines FROM vendor_lines GROUP BY file_id),
outcomes AS (
    SELECT file_id, count(reason) AS bad, count(*) - count(reason) AS good,
           count(*) FILTER (reason IS NULL AND date BETWEEN '2013-01-01' AND '2024-10-30') AS loaded
    FROM vendor_bars SEMI JOIN securities USING (ticker)
    GROUP BY file_id
)
SELECT files.*, coalesce(data_lines, 0) AS data_lines, coalesce(bad, 0) AS bad_lines,
       coalesce(good - loaded, 0) AS outside_lines, coalesce(loaded, 0) AS loaded_rows
FROM files LEFT JOIN sizes USING (file_id) LEFT JOIN outcomes USING (file_id)
