WITH days AS (
    SELECT DISTINCT station, obs_date
    FROM observations
    WHERE station IS NOT NULL AND obs_date IS NOT NULL
)
SELECT
    station,
    lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) + 1 AS gap_start,
    obs_date - 1 AS gap_end,
    (obs_date - gap_start)::INT AS missing_days
FROM days
QUALIFY missing_days > 0
