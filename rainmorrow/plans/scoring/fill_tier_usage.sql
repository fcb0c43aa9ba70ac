WITH raw AS (
    SELECT 'request' AS tier, *, month(obs_date) AS month_no FROM score_requests
    UNION ALL BY NAME
    SELECT 'station_month' AS tier, * FROM station_fills WHERE model_version = 'v2'
    UNION ALL BY NAME
    SELECT if(month_no = 0, 'global', 'month') AS tier, *
    FROM fallback_fills
    WHERE model_version = 'v2'
),
reports AS $nan_as_null,
texts AS (
    SELECT tier, station, month_no, reading, value::VARCHAR AS value FROM $numeric_values
    UNION ALL
    SELECT tier, station, month_no, reading, value FROM $text_values
),
cells AS (FROM texts WHERE tier = 'request'),
fills AS (SELECT * RENAME (value AS fill_value) FROM texts)
SELECT
    reading,
    count(value) AS present_count,
    count(station_month_fill) FILTER (value IS NULL) AS station_month_count,
    count(month_fill) FILTER (coalesce(value, station_month_fill) IS NULL) AS month_count,
    count(global_fill) FILTER (coalesce(value, station_month_fill, month_fill) IS NULL)
        AS global_count,
    count(*) FILTER (filled_value IS NULL) AS unfilled_count
FROM $cells_with_fills
GROUP BY reading
