WITH reports AS $usable_rows
SELECT
    station, month_no,
    count(*) AS row_count,
    avg(rained) AS rain_share,
    avg(rainfall_tomorrow) AS mean_rainfall_tomorrow,
    avg(numbers.sunshine) AS mean_sunshine,
    avg(numbers.evaporation) AS mean_evaporation
FROM reports
JOIN $self_filled_numbers numbers USING (row_key)
GROUP BY ALL
