-- The text readings of the enclosing query's `reports`, filled from these same rows.
WITH cells AS $text_values, fills AS $mode_tiers
SELECT
    row_key,
    max(filled_value) FILTER (reading = 'wind_gust_dir') AS wind_gust_dir,
    max(filled_value) FILTER (reading = 'wind_dir_9am') AS wind_dir_9am,
    max(filled_value) FILTER (reading = 'wind_dir_3pm') AS wind_dir_3pm,
    max(filled_value) FILTER (reading = 'rain_today') AS rain_today,
    (count(filled_value) - count(value))::INT AS filled_count
FROM $cells_with_fills
GROUP BY row_key
