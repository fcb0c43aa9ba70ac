SELECT
    count(*) AS row_count,
    avg(loss) AS log_loss,
    avg(right_at_half) AS accuracy,
    count(*) FILTER (said_rain = 1 AND rained = 1) AS tp,
    count(*) FILTER (said_rain = 1 AND rained = 0) AS fp,
    count(*) FILTER (said_rain = 0 AND rained = 1) AS fn,
    count(*) FILTER (said_rain = 0 AND rained = 0) AS tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM $current_errors
