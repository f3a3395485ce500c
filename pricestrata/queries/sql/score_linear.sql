-- uses: model_predictions
SELECT ticker, date, model_id, prediction FROM model_predictions WHERE in_use
