WITH observed AS (
    SELECT
        station,
        obs_date - 1 AS obs_date,
        first(rainfall ORDER BY received_at DESC, obs_id DESC) AS observed_mm
    FROM $clean_observations
    WHERE rainfall IS NOT NULL
    GROUP BY ALL
)
SELECT
    request_id, station, obs_date, pred_rainfall_mm, pred_rain, observed_mm,
    CASE
        WHEN pred_rain IS NULL THEN 'unscored'
        WHEN observed_mm IS NULL THEN 'unverified'
        WHEN pred_rain = 'Yes' AND observed_mm > 1 THEN 'hit'
        WHEN observed_mm > 1 THEN 'miss'
        WHEN pred_rain = 'Yes' THEN 'false_alarm'
        ELSE 'correct_dry'
    END AS outcome
FROM $issued_forecasts
LEFT JOIN observed USING (station, obs_date)
