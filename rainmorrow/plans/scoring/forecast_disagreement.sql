SELECT
    station,
    count(*) AS request_count,
    count(pred_rain) AS scored_count,
    count(*) FILTER (pred_rain = 'No' AND pred_rainfall_mm > 1) AS no_but_wet,
    count(*) FILTER (pred_rain = 'Yes' AND pred_rainfall_mm <= 1) AS yes_but_dry,
    (no_but_wet + yes_but_dry) / nullif(scored_count, 0) AS disagree_share
FROM $issued_forecasts
GROUP BY station
