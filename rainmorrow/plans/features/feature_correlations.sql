WITH targets AS $usable_rows,
cells AS (
    SELECT obs_id, feature AS variable, value FROM $unscaled_training_features
    UNION ALL SELECT obs_id, 'rained', rained FROM targets
    UNION ALL SELECT obs_id, 'rainfall_tomorrow', rainfall_tomorrow FROM targets
)
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS row_count,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM cells a JOIN cells b ON a.obs_id = b.obs_id AND a.variable < b.variable
GROUP BY a.variable, b.variable
