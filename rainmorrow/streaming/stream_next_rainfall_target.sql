SELECT * EXCLUDE (days_ahead) FROM $next_rainfall_target WHERE next_obs_id IS NOT NULL
