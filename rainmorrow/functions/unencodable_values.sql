-- The values in the enclosing query's `reports` that cannot be encoded.
SELECT row_key, 'obs_date' AS column_name, station, NULL AS bad_value
FROM reports
WHERE obs_date IS NULL
UNION
SELECT row_key, reading, station, value
FROM $text_values
WHERE CASE
    WHEN reading = 'rain_today' THEN value NOT IN ('Yes', 'No')
    ELSE value NOT IN (SELECT point FROM $compass_points)
END
