-- uses: linear_shap
SELECT feature, year(date)::INTEGER AS year, avg(abs(shap)) AS mean_abs_shap
FROM linear_shap
GROUP BY ALL
