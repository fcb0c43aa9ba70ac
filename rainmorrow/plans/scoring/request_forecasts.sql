-- Each distinct request's forecast under every saved model.
WITH features AS $request_features
SELECT
    request_id, station, obs_date, received_at, model_version,
    round_even(predicted_mm * 100, 0) / 100 AS pred_rainfall_mm,
    round_even(rain_prob * 10000, 0) / 10000 AS pred_rain_prob,
    CASE WHEN rain_prob >= threshold THEN 'Yes' WHEN rain_prob < threshold THEN 'No' END
        AS pred_rain
FROM (SELECT DISTINCT row_key, model_version FROM features)
JOIN model_config USING (model_version)
LEFT JOIN $network_outputs USING (row_key, model_version)
JOIN (SELECT DISTINCT * FROM score_requests) ON request_id = row_key
