-- One row per row of the enclosing query's `reports` and numeric reading.
FROM reports
UNPIVOT INCLUDE NULLS (value FOR reading IN (
    min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_speed, wind_speed_9am,
    wind_speed_3pm, humidity_9am, humidity_3pm, pressure_9am, pressure_3pm, cloud_9am, cloud_3pm,
    temp_9am, temp_3pm
))
