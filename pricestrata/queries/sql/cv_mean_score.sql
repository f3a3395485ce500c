-- uses: fold_metrics
SELECT model_id, avg(rmse) AS mean_rmse, max(rmse) AS worst_rmse FROM fold_metrics GROUP BY model_id
