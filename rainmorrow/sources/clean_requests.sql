-- Every delivered request with its month, and NaN as null.
WITH raw AS (FROM score_requests)
SELECT *, month(obs_date)::INT AS month_no FROM $nan_as_null
