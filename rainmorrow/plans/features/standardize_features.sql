WITH scaled AS (
    SELECT obs_id, rained, feature, (value - feature_mean) / feature_scale AS value
    FROM $unscaled_training_features
    JOIN $fit_scaler USING (feature)
)
SELECT * FROM $column_per_feature
