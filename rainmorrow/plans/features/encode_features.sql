WITH filled AS (SELECT *, obs_id AS row_key FROM $clean_observations)
SELECT * RENAME (row_key AS obs_id) FROM $encoded_readings
