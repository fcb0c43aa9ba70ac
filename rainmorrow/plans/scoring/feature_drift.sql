SELECT
    date_trunc('month', obs_date)::DATE AS month_start,
    feature,
    count(value) AS value_count,
    avg(value) AS scaled_mean,
    stddev_pop(value) AS scaled_std,
    count(*) FILTER (abs(value) > 3) AS far_count
FROM $request_features
JOIN (SELECT DISTINCT request_id AS row_key, obs_date FROM score_requests) USING (row_key)
WHERE model_version = 'v2' AND obs_date IS NOT NULL
GROUP BY ALL
