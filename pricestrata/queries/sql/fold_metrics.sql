-- uses: model_predictions, training_set, expanding_folds
SELECT model_id, test_fold AS fold, count(*) AS n_test,
       avg((excess_return_12m - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN var_pop(excess_return_12m) > 0 THEN 1 - mse / var_pop(excess_return_12m)
            ELSE (mse = 0)::DOUBLE END AS r2
FROM training_set
JOIN expanding_folds USING (ticker, date)
JOIN model_predictions USING (ticker, date)
WHERE test_fold IS NOT NULL
GROUP BY model_id, test_fold
