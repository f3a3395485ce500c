-- One row per saved model and feature; a coefficient that is not finite is null.
SELECT model_id, in_use, CASE WHEN isfinite(intercept) THEN intercept END AS intercept,
       name[3:] AS feature, CASE WHEN isfinite(value) THEN value END AS weight
FROM (
    UNPIVOT (
        SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) = 1 AS in_use
        FROM linear_models
    ) ON COLUMNS('^w_')
)
