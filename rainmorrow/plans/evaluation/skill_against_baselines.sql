WITH measured AS (
    SELECT
        *,
        if(
            min(rainfall_tomorrow) OVER earlier = max(rainfall_tomorrow) OVER earlier,
            min(rainfall_tomorrow) OVER earlier,
            avg(rainfall_tomorrow) OVER earlier
        ) AS running_mean
    FROM $current_errors
    WINDOW earlier AS (
        PARTITION BY station ORDER BY obs_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY running_mean IS NOT NULL
)
SELECT
    station,
    count(*) AS row_count,
    avg(error * error) AS model_mse,
    avg(rainfall_tomorrow ** 2) AS dry_mse,
    avg((rainfall_tomorrow - running_mean) ** 2) AS running_mean_mse,
    1 - model_mse / nullif(running_mean_mse, 0) AS skill
FROM measured
GROUP BY station
