-- uses: training_set
SELECT year(date)::INTEGER AS year, ceil(5 * place / field)::INTEGER AS quintile,
       count(*) AS n_rows, avg(momentum_12m) AS mean_momentum,
       avg(excess_return_12m) AS mean_excess,
       avg((excess_return_12m >= 0.02)::INTEGER) AS hit_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY momentum_12m, ticker) AS place,
           count(*) OVER (PARTITION BY date) AS field
    FROM training_set
)
GROUP BY ALL
