-- Every report with the values of its station's next one, and how preparation judges it.
WITH reports AS (SELECT *, obs_id AS row_key FROM $clean_observations),
linked AS (
    SELECT
        *,
        if(station IS NULL, NULL, lead(obs_id) OVER series) AS next_obs_id,
        if(station IS NULL, NULL, lead(obs_date) OVER series) AS next_date,
        if(station IS NULL, NULL, lead(rainfall) OVER series) AS rainfall_tomorrow
    FROM reports
    WINDOW series AS (PARTITION BY station ORDER BY obs_date NULLS LAST, obs_id)
)
SELECT
    *,
    coalesce(station IN (SELECT station FROM study_stations), false) AS listed,
    list_count([
        min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_speed, wind_speed_9am,
        wind_speed_3pm, humidity_9am, humidity_3pm, pressure_9am, pressure_3pm, cloud_9am,
        cloud_3pm, temp_9am, temp_3pm, rainfall_tomorrow, month_no
    ]) + list_count([
        obs_date::VARCHAR, station, wind_gust_dir, wind_dir_9am, wind_dir_3pm, rain_today,
        rain_tomorrow
    ]) < 12 AS sparse,
    rain_tomorrow IS NOT NULL AND rainfall_tomorrow IS NOT NULL AS labelled,
    rain_tomorrow IN ('Yes', 'No')
        AND obs_id NOT IN (SELECT row_key FROM $unencodable_values) AS usable
FROM linked
