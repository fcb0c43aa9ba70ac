SELECT
    station,
    CASE
        WHEN next_date IS NULL THEN 'undated'
        WHEN next_date = obs_date THEN 'same_day'
        WHEN next_date = obs_date + 1 THEN 'next_day'
        ELSE 'gap'
    END AS step_kind,
    count(*) AS row_count,
    count(*) FILTER (rain_tomorrow = 'Yes' AND rainfall_tomorrow <= 1) AS yes_but_dry,
    count(*) FILTER (rain_tomorrow = 'No' AND rainfall_tomorrow > 1) AS no_but_wet,
    (yes_but_dry + no_but_wet) / row_count AS disagree_share
FROM $usable_rows
GROUP BY station, step_kind
