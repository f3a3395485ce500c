-- uses: training_set
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (ticker, date) REPLACE (volume::DOUBLE AS volume) FROM training_set)
    ON * EXCLUDE (ordinal)
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows, avg(a.value) AS mean_a,
       covar_pop(a.value, b.value) AS covariance,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (ordinal)
GROUP BY a.name, b.name
