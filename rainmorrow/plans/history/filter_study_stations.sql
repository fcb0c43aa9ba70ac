SELECT obs_id, station, obs_date, month(obs_date)::INT AS month_no
FROM observations
WHERE station IN (SELECT station FROM study_stations)
