SELECT request_id, station, obs_date, pred_rainfall_mm, pred_rain_prob, pred_rain
FROM $issued_forecasts
