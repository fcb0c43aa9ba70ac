SELECT
    CASE grouping(month_no, station) WHEN 0 THEN 'station_month' WHEN 1 THEN 'month'
        ELSE 'global' END AS tier,
    station, month_no,
    count(*) AS row_count,
    avg(error * error) AS mse,
    avg(abs(error)) AS mae,
    avg(loss) AS log_loss,
    avg(right_at_half) AS accuracy,
    coalesce(2 * sum(said_rain * rained) / nullif(sum(said_rain + rained), 0), 0) AS f1
FROM $current_errors
GROUP BY ROLLUP (month_no, station)
HAVING count(*) > 0
