-- The current model's predictions and errors on the history.
SELECT * FROM $history_errors WHERE model_version = 'v2'
