-- uses: gold_features, model_weights
WITH cells AS (
    SELECT *, avg(feature_value) OVER (PARTITION BY feature) AS background
    FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM gold_features)
    UNPIVOT INCLUDE NULLS (
        feature_value FOR feature IN (open, high, low, close, adj_close, volume, momentum_12m)
    )
)
SELECT ticker, date, feature, feature_value, weight * (feature_value - background) AS shap,
       CASE WHEN count(weight * background) OVER bar = 7
            THEN intercept + sum(weight * background) OVER bar END AS base_value
FROM cells JOIN model_weights USING (feature)
WHERE in_use
WINDOW bar AS (PARTITION BY ticker, date)
