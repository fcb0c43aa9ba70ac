SELECT obs_id, station, obs_date, rained, rainfall_tomorrow, predicted_mm, rain_prob
FROM $current_errors
