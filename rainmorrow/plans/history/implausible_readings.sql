WITH reports AS $clean_observations
SELECT
    station, reading,
    count(*) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date
FROM $numeric_values
WHERE NOT CASE
    WHEN reading LIKE '%temp%' THEN value BETWEEN -90 AND 57
    WHEN reading LIKE 'wind%' THEN value BETWEEN 0 AND 410
    WHEN reading LIKE 'humidity%' THEN value BETWEEN 0 AND 100
    WHEN reading LIKE 'pressure%' THEN value BETWEEN 870 AND 1085
    WHEN reading LIKE 'cloud%' THEN value BETWEEN 0 AND 8
    WHEN reading = 'rainfall' THEN value BETWEEN 0 AND 1850
    WHEN reading = 'evaporation' THEN value BETWEEN 0 AND 200
    WHEN reading = 'sunshine' THEN value BETWEEN 0 AND 24
END
GROUP BY station, reading
