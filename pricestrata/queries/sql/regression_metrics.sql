-- uses: predict
SELECT count(*) AS n_rows, avg((excess_return_12m - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN var_pop(excess_return_12m) > 0 THEN 1 - mse / var_pop(excess_return_12m)
            ELSE (mse = 0)::DOUBLE END AS r2
FROM predict
WHERE prediction IS NOT NULL
