WITH gaps AS (
    WITH reports AS $clean_observations
    SELECT obs_id, (count(*) FILTER (missing))::INT AS filled_count
    FROM (
        SELECT obs_id, value IS NULL AS missing FROM $numeric_values
        UNION ALL
        SELECT obs_id, value IS NULL FROM $text_values
    )
    GROUP BY obs_id
)
SELECT
    filled_count,
    count(*) AS row_count,
    avg(error * error) AS mse,
    avg(abs(error)) AS mae,
    avg(loss) AS log_loss,
    avg(right_at_half) AS accuracy,
    coalesce(2 * sum(said_rain * rained) / nullif(sum(said_rain + rained), 0), 0) AS f1
FROM $current_errors
JOIN gaps USING (obs_id)
GROUP BY filled_count
