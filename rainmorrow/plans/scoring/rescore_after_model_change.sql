WITH forecasts AS $request_forecasts
SELECT
    request_id,
    newer.model_version,
    older.pred_rainfall_mm AS old_rainfall_mm,
    older.pred_rain_prob AS old_rain_prob,
    older.pred_rain AS old_rain,
    newer.pred_rainfall_mm, newer.pred_rain_prob, newer.pred_rain,
    older.pred_rain IS DISTINCT FROM newer.pred_rain AS label_changed
FROM forecasts older
JOIN forecasts newer USING (request_id)
WHERE older.model_version = 'v1' AND newer.model_version = 'v2'
