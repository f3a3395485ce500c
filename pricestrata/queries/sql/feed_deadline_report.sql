-- uses: classified_deliveries
SELECT date, timezone('UTC', deadline) AS deadline, count(*) AS bar_count,
       count(*) FILTER (is_on_time) AS on_time_count, on_time_count / bar_count AS on_time_share,
       timezone('UTC', max(arrival)) AS last_arrival
FROM (
    SELECT ticker, date, deadline, min(received_at) AS arrival,
           bool_or(class = 'on_time') AS is_on_time
    FROM classified_deliveries
    WHERE class IN ('late', 'on_time') AND date >= DATE '2024-10-31'
    GROUP BY ALL
) AS bars
GROUP BY date, bars.deadline
