WITH errors AS (
    SELECT unnest(['all', if(rained = 1, 'rain', 'dry')]) AS segment, error FROM $current_errors
)
SELECT
    segment,
    count(error) AS row_count,
    avg(error * error) AS mse,
    avg(abs(error)) AS mae,
    avg(error) AS mean_error
FROM (SELECT unnest(['all', 'rain', 'dry']) AS segment)
LEFT JOIN errors USING (segment)
GROUP BY segment
