SELECT ticker, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date
FROM raw_prices
GROUP BY ticker
