SELECT
    station, obs_date,
    count(*) AS report_count,
    count(DISTINCT row(
        min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_dir, wind_gust_speed,
        wind_dir_9am, wind_dir_3pm, wind_speed_9am, wind_speed_3pm, humidity_9am, humidity_3pm,
        pressure_9am, pressure_3pm, cloud_9am, cloud_3pm, temp_9am, temp_3pm, rain_today,
        rain_tomorrow
    )) AS distinct_reports,
    first(obs_id ORDER BY received_at DESC, obs_id DESC) AS latest_obs_id,
    min(rainfall) AS min_rainfall,
    max(rainfall) AS max_rainfall
FROM $clean_observations
WHERE station IS NOT NULL AND obs_date IS NOT NULL
GROUP BY station, obs_date
HAVING count(*) > 1
