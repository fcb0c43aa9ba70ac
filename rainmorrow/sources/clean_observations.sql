-- The history with its month, and NaN as null.
WITH raw AS (FROM observations)
SELECT *, month(obs_date)::INT AS month_no FROM $nan_as_null
