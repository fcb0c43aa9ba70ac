SELECT
    feature,
    list_position([
        'min_temp', 'max_temp', 'rainfall', 'evaporation', 'sunshine', 'wind_gust_speed',
        'wind_speed_9am', 'wind_speed_3pm', 'humidity_9am', 'humidity_3pm', 'pressure_9am',
        'pressure_3pm', 'cloud_9am', 'cloud_3pm', 'temp_9am', 'temp_3pm', 'rain_today',
        'wind_gust_dir_sin', 'wind_gust_dir_cos', 'wind_dir_9am_sin', 'wind_dir_9am_cos',
        'wind_dir_3pm_sin', 'wind_dir_3pm_cos', 'month_sin', 'month_cos'
    ], feature) AS feature_no,
    count(value) AS value_count,
    avg(value) AS feature_mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS feature_scale
FROM $unscaled_training_features
GROUP BY feature
