SELECT
    obs_id, station, obs_date, next_obs_id, rainfall_tomorrow,
    (next_date - obs_date)::INT AS days_ahead
FROM $linked_reports
