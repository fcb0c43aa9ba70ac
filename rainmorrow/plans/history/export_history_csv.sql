WITH tokens AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ])
)
SELECT * EXCLUDE (received_at, month_no) REPLACE (
    if(station IN (FROM tokens), NULL, station) AS station,
    if(wind_gust_dir IN (FROM tokens), NULL, wind_gust_dir) AS wind_gust_dir,
    if(wind_dir_9am IN (FROM tokens), NULL, wind_dir_9am) AS wind_dir_9am,
    if(wind_dir_3pm IN (FROM tokens), NULL, wind_dir_3pm) AS wind_dir_3pm,
    if(rain_today IN (FROM tokens), NULL, rain_today) AS rain_today,
    if(rain_tomorrow IN (FROM tokens), NULL, rain_tomorrow) AS rain_tomorrow
)
FROM $clean_observations
