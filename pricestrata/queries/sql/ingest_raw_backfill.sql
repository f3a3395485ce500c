-- uses: stream_vendor_ingest
SELECT * EXCLUDE (file_id, line_no) FROM stream_vendor_ingest WHERE date < DATE '2024-10-31'
