-- uses: linear_shap_values
SELECT feature, avg(abs(shap)) AS mean_abs_shap,
       row_number() OVER (ORDER BY avg(abs(shap)) DESC NULLS LAST, feature)::INTEGER
           AS importance_rank
FROM linear_shap_values
GROUP BY feature
