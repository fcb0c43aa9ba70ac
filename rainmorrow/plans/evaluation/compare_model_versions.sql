WITH shared AS (
    SELECT *, count(*) FILTER (said_rain = rained) OVER (PARTITION BY obs_id) AS right_versions
    FROM $history_errors
    QUALIFY count(*) OVER (PARTITION BY obs_id) = (SELECT count(*) FROM model_config)
)
SELECT
    model_version,
    count(*) AS row_count,
    avg(error * error) AS mse,
    avg(abs(error)) AS mae,
    avg(loss) AS log_loss,
    coalesce(2 * sum(said_rain * rained) / nullif(sum(said_rain + rained), 0), 0) AS f1,
    count(*) FILTER (said_rain = rained AND right_versions = 1) AS only_right
FROM shared
GROUP BY model_version
