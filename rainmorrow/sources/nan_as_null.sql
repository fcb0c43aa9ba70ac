-- The rows of the enclosing query's `raw`, with NaN readings as null.
SELECT * REPLACE (
    if(isnan(min_temp), NULL, min_temp) AS min_temp,
    if(isnan(max_temp), NULL, max_temp) AS max_temp,
    if(isnan(rainfall), NULL, rainfall) AS rainfall,
    if(isnan(evaporation), NULL, evaporation) AS evaporation,
    if(isnan(sunshine), NULL, sunshine) AS sunshine,
    if(isnan(wind_gust_speed), NULL, wind_gust_speed) AS wind_gust_speed,
    if(isnan(wind_speed_9am), NULL, wind_speed_9am) AS wind_speed_9am,
    if(isnan(wind_speed_3pm), NULL, wind_speed_3pm) AS wind_speed_3pm,
    if(isnan(humidity_9am), NULL, humidity_9am) AS humidity_9am,
    if(isnan(humidity_3pm), NULL, humidity_3pm) AS humidity_3pm,
    if(isnan(pressure_9am), NULL, pressure_9am) AS pressure_9am,
    if(isnan(pressure_3pm), NULL, pressure_3pm) AS pressure_3pm,
    if(isnan(cloud_9am), NULL, cloud_9am) AS cloud_9am,
    if(isnan(cloud_3pm), NULL, cloud_3pm) AS cloud_3pm,
    if(isnan(temp_9am), NULL, temp_9am) AS temp_9am,
    if(isnan(temp_3pm), NULL, temp_3pm) AS temp_3pm
)
FROM raw
