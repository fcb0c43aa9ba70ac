WITH reports AS $clean_observations
SELECT * FROM $median_tiers
