SELECT
    obs_id, station, obs_date,
    row_number() OVER (ORDER BY station NULLS LAST, obs_date NULLS LAST, obs_id) AS row_no
FROM observations
