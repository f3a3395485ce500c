-- uses: cv_mean_score
SELECT cv_mean_score.*,
       row_number() OVER (ORDER BY mean_rmse NULLS LAST, model_id)::INTEGER AS model_rank,
       model_rank = 1 AS is_best,
       row_number() OVER (ORDER BY saved_at DESC, model_id DESC) = 1 AS in_use
FROM cv_mean_score JOIN linear_models USING (model_id)
