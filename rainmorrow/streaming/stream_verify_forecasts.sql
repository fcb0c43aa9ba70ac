SELECT
    station,
    count(*) FILTER (outcome = 'unscored') AS unscored,
    count(*) FILTER (outcome = 'unverified') AS unverified,
    count(*) FILTER (outcome = 'hit') AS hits,
    count(*) FILTER (outcome = 'miss') AS misses,
    count(*) FILTER (outcome = 'false_alarm') AS false_alarms,
    count(*) FILTER (outcome = 'correct_dry') AS correct_dry,
    avg(abs(pred_rainfall_mm - observed_mm)) AS mae
FROM $verify_forecasts
WHERE station IS NOT NULL
GROUP BY station
