-- One row per row of the enclosing query's `reports` and text reading.
FROM reports
UNPIVOT INCLUDE NULLS (value FOR reading IN (
    wind_gust_dir, wind_dir_9am, wind_dir_3pm, rain_today
))
