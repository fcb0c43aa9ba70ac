-- The rows of the enclosing query's `filled` as `row_key` and the 25 features.
WITH compass AS $compass_points
SELECT
    row_key,
    min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_speed, wind_speed_9am,
    wind_speed_3pm, humidity_9am, humidity_3pm, pressure_9am, pressure_3pm, cloud_9am, cloud_3pm,
    temp_9am, temp_3pm,
    (CASE rain_today WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END)::DOUBLE AS rain_today,
    sin(gust.angle) AS wind_gust_dir_sin, cos(gust.angle) AS wind_gust_dir_cos,
    sin(morning.angle) AS wind_dir_9am_sin, cos(morning.angle) AS wind_dir_9am_cos,
    sin(afternoon.angle) AS wind_dir_3pm_sin, cos(afternoon.angle) AS wind_dir_3pm_cos,
    sin(radians(30 * month_no)) AS month_sin, cos(radians(30 * month_no)) AS month_cos
FROM filled
LEFT JOIN compass gust ON gust.point = wind_gust_dir
LEFT JOIN compass morning ON morning.point = wind_dir_9am
LEFT JOIN compass afternoon ON afternoon.point = wind_dir_3pm
