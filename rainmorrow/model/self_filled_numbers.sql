-- The numeric readings of the enclosing query's `reports`, filled from these same rows.
WITH cells AS $numeric_values, fills AS $median_tiers
SELECT
    row_key,
    max(filled_value) FILTER (reading = 'min_temp') AS min_temp,
    max(filled_value) FILTER (reading = 'max_temp') AS max_temp,
    max(filled_value) FILTER (reading = 'rainfall') AS rainfall,
    max(filled_value) FILTER (reading = 'evaporation') AS evaporation,
    max(filled_value) FILTER (reading = 'sunshine') AS sunshine,
    max(filled_value) FILTER (reading = 'wind_gust_speed') AS wind_gust_speed,
    max(filled_value) FILTER (reading = 'wind_speed_9am') AS wind_speed_9am,
    max(filled_value) FILTER (reading = 'wind_speed_3pm') AS wind_speed_3pm,
    max(filled_value) FILTER (reading = 'humidity_9am') AS humidity_9am,
    max(filled_value) FILTER (reading = 'humidity_3pm') AS humidity_3pm,
    max(filled_value) FILTER (reading = 'pressure_9am') AS pressure_9am,
    max(filled_value) FILTER (reading = 'pressure_3pm') AS pressure_3pm,
    max(filled_value) FILTER (reading = 'cloud_9am') AS cloud_9am,
    max(filled_value) FILTER (reading = 'cloud_3pm') AS cloud_3pm,
    max(filled_value) FILTER (reading = 'temp_9am') AS temp_9am,
    max(filled_value) FILTER (reading = 'temp_3pm') AS temp_3pm,
    (count(filled_value) - count(value))::INT AS filled_count
FROM $cells_with_fills
GROUP BY row_key
