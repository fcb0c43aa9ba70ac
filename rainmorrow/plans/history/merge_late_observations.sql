WITH punctual AS (
    FROM observations
    WHERE obs_date IS NULL OR make_timestamp(epoch_us(received_at))::DATE - obs_date <= 2
),
old_table AS (WITH observations AS (FROM punctual) FROM $prepare_training_rows),
new_table AS $prepare_training_rows
SELECT
    obs_id,
    coalesce(new_table.station, old_table.station) AS station,
    old_table.rainfall_tomorrow AS old_target,
    new_table.rainfall_tomorrow AS new_target,
    CASE
        WHEN old_table.obs_id IS NULL THEN 'insert'
        WHEN new_table.obs_id IS NULL THEN 'delete'
        WHEN old_target <> new_target THEN 'update'
        ELSE 'keep'
    END AS action
FROM old_table
FULL JOIN new_table USING (obs_id)
