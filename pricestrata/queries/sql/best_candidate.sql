-- uses: model_leaderboard
SELECT model_id, mean_rmse, worst_rmse FROM model_leaderboard WHERE is_best
