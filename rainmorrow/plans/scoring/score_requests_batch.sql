SELECT requests.* EXCLUDE (received_at, month_no), pred_rainfall_mm, pred_rain_prob, pred_rain
FROM $clean_requests requests
JOIN $issued_forecasts USING (request_id)
