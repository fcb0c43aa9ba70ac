WITH reports AS (
    SELECT *, request_id AS row_key, make_timestamp(epoch_us(received_at))::DATE AS arrival_date
    FROM $clean_requests
),
known AS (SELECT station FROM station_fills WHERE model_version = 'v2')
SELECT
    arrival_date,
    count(*) AS row_count,
    count(*) FILTER (obs_date < arrival_date) AS late_rows,
    sum(20 - list_count([wind_gust_dir, wind_dir_9am, wind_dir_3pm, rain_today]) - list_count([
        min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_speed, wind_speed_9am,
        wind_speed_3pm, humidity_9am, humidity_3pm, pressure_9am, pressure_3pm, cloud_9am,
        cloud_3pm, temp_9am, temp_3pm
    ]))::BIGINT AS missing_values,
    count(*) FILTER (station IS NULL OR station NOT IN (FROM known)) AS unknown_station_rows,
    count(*) FILTER (row_key IN (SELECT row_key FROM $unencodable_values)) AS unscorable_rows
FROM reports
GROUP BY arrival_date
