-- uses: linear_shap, model_weights
SELECT feature, weight, avg(abs(feature_value - background)) AS mean_abs_deviation,
       avg(abs(shap)) AS mean_abs_shap,
       row_number() OVER (ORDER BY avg(abs(shap)) DESC NULLS LAST, feature)::INTEGER
           AS importance_rank
FROM (SELECT *, avg(feature_value) OVER (PARTITION BY feature) AS background FROM linear_shap)
JOIN model_weights USING (feature)
WHERE in_use
GROUP BY feature, weight
