SELECT
    station, obs_date + 1 AS forecast_date, request_id,
    pred_rainfall_mm, pred_rain_prob, pred_rain
FROM $issued_forecasts
WHERE station IS NOT NULL AND obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, obs_date ORDER BY received_at DESC, request_id DESC
) = 1
