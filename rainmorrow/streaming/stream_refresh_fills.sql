WITH reports AS $clean_observations,
modes AS (
    SELECT station, month_no, map(list(reading), list(fill_value)) AS commonest
    FROM $mode_tiers
    WHERE tier = 'station_month'
    GROUP BY ALL
)
SELECT
    station, month_no,
    count(*) AS row_count,
    median(min_temp) AS min_temp,
    median(max_temp) AS max_temp,
    median(rainfall) AS rainfall,
    median(evaporation) AS evaporation,
    median(sunshine) AS sunshine,
    max(commonest['wind_gust_dir']) AS wind_gust_dir,
    median(wind_gust_speed) AS wind_gust_speed,
    max(commonest['wind_dir_9am']) AS wind_dir_9am,
    max(commonest['wind_dir_3pm']) AS wind_dir_3pm,
    median(wind_speed_9am) AS wind_speed_9am,
    median(wind_speed_3pm) AS wind_speed_3pm,
    median(humidity_9am) AS humidity_9am,
    median(humidity_3pm) AS humidity_3pm,
    median(pressure_9am) AS pressure_9am,
    median(pressure_3pm) AS pressure_3pm,
    median(cloud_9am) AS cloud_9am,
    median(cloud_3pm) AS cloud_3pm,
    median(temp_9am) AS temp_9am,
    median(temp_3pm) AS temp_3pm,
    max(commonest['rain_today']) AS rain_today
FROM reports
JOIN modes USING (station, month_no)
GROUP BY station, month_no
