-- Every saved model's prediction for every gold feature row.
-- uses: gold_features
WITH models AS (
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) = 1 AS in_use
    FROM linear_models
),
summed AS (
    SELECT ticker, date, model_id, in_use,
           intercept + open * w_open + high * w_high + low * w_low + close * w_close
           + adj_close * w_adj_close + volume * w_volume + momentum_12m * w_momentum_12m AS total
    FROM (SELECT *, unnest((SELECT list(models) FROM models), recursive := true) FROM gold_features)
)
SELECT * EXCLUDE (total), CASE WHEN isfinite(total) THEN total END AS prediction FROM summed
