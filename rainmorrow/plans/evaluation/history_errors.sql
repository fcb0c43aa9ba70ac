-- Every saved model's predictions and errors on the usable rows that it can predict.
WITH reports AS $usable_rows, features AS $saved_features
SELECT
    model_version, obs_id, station, obs_date, month_no, rained, rainfall_tomorrow,
    predicted_mm, rain_prob,
    predicted_mm - rainfall_tomorrow AS error,
    -ln(greatest(1e-7, least(1 - 1e-7, if(rained = 1, rain_prob, 1 - rain_prob)))) AS loss,
    (rain_prob >= threshold)::INT AS said_rain,
    ((rain_prob > 0.5)::INT = rained)::INT AS right_at_half
FROM reports
JOIN $network_outputs USING (row_key)
JOIN model_config USING (model_version)
