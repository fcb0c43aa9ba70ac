SELECT
    obs_id, obs_date, station, min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_dir,
    wind_gust_speed, wind_dir_9am, wind_dir_3pm, wind_speed_9am, wind_speed_3pm, humidity_9am,
    humidity_3pm, pressure_9am, pressure_3pm, cloud_9am, cloud_3pm, temp_9am, temp_3pm,
    rain_today, rain_tomorrow, rainfall_tomorrow, month_no, usable
FROM $linked_reports
WHERE listed AND NOT sparse AND labelled
