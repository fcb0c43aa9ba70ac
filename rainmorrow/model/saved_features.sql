-- The scaled features of the enclosing query's `reports` under every saved model.
WITH first_tier AS (WITH raw AS (FROM station_fills) FROM $nan_as_null),
fallback AS (WITH raw AS (FROM fallback_fills) FROM $nan_as_null),
versioned AS (
    SELECT *, unnest((SELECT list(DISTINCT model_version) FROM model_scaler)) AS model_version
    FROM reports
),
filled AS (
    SELECT
        {'id': r.row_key, 'version': r.model_version} AS row_key,
        r.month_no,
        coalesce(r.min_temp, s.min_temp, m.min_temp, g.min_temp) AS min_temp,
        coalesce(r.max_temp, s.max_temp, m.max_temp, g.max_temp) AS max_temp,
        coalesce(r.rainfall, s.rainfall, m.rainfall, g.rainfall) AS rainfall,
        coalesce(r.evaporation, s.evaporation, m.evaporation, g.evaporation) AS evaporation,
        coalesce(r.sunshine, s.sunshine, m.sunshine, g.sunshine) AS sunshine,
        coalesce(r.wind_gust_dir, s.wind_gust_dir, m.wind_gust_dir, g.wind_gust_dir)
            AS wind_gust_dir,
        coalesce(r.wind_gust_speed, s.wind_gust_speed, m.wind_gust_speed, g.wind_gust_speed)
            AS wind_gust_speed,
        coalesce(r.wind_dir_9am, s.wind_dir_9am, m.wind_dir_9am, g.wind_dir_9am) AS wind_dir_9am,
        coalesce(r.wind_dir_3pm, s.wind_dir_3pm, m.wind_dir_3pm, g.wind_dir_3pm) AS wind_dir_3pm,
        coalesce(r.wind_speed_9am, s.wind_speed_9am, m.wind_speed_9am, g.wind_speed_9am)
            AS wind_speed_9am,
        coalesce(r.wind_speed_3pm, s.wind_speed_3pm, m.wind_speed_3pm, g.wind_speed_3pm)
            AS wind_speed_3pm,
        coalesce(r.humidity_9am, s.humidity_9am, m.humidity_9am, g.humidity_9am) AS humidity_9am,
        coalesce(r.humidity_3pm, s.humidity_3pm, m.humidity_3pm, g.humidity_3pm) AS humidity_3pm,
        coalesce(r.pressure_9am, s.pressure_9am, m.pressure_9am, g.pressure_9am) AS pressure_9am,
        coalesce(r.pressure_3pm, s.pressure_3pm, m.pressure_3pm, g.pressure_3pm) AS pressure_3pm,
        coalesce(r.cloud_9am, s.cloud_9am, m.cloud_9am, g.cloud_9am) AS cloud_9am,
        coalesce(r.cloud_3pm, s.cloud_3pm, m.cloud_3pm, g.cloud_3pm) AS cloud_3pm,
        coalesce(r.temp_9am, s.temp_9am, m.temp_9am, g.temp_9am) AS temp_9am,
        coalesce(r.temp_3pm, s.temp_3pm, m.temp_3pm, g.temp_3pm) AS temp_3pm,
        coalesce(r.rain_today, s.rain_today, m.rain_today, g.rain_today) AS rain_today
    FROM versioned r
    LEFT JOIN first_tier s USING (model_version, station, month_no)
    LEFT JOIN fallback m USING (model_version, month_no)
    LEFT JOIN (FROM fallback WHERE month_no = 0) g USING (model_version)
)
SELECT
    row_key.id AS row_key, model_version, feature, feature_no,
    (value - feature_mean) / feature_scale AS value
FROM (SELECT *, row_key.version AS model_version FROM $feature_values)
JOIN model_scaler USING (model_version, feature)
