-- uses: classified_deliveries
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start,
       sum(copies)::BIGINT AS row_count, count(*) AS delivery_count,
       count(*) FILTER (class = 'unkeyed') AS unkeyed_count,
       count(*) FILTER (class = 'invalid') AS invalid_count,
       count(*) FILTER (class = 'late') AS late_count,
       count(*) FILTER (class = 'on_time') AS on_time_count
FROM classified_deliveries
GROUP BY hour_start
