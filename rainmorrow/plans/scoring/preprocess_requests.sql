WITH scaled AS (
    SELECT row_key AS request_id, feature, value FROM $request_features WHERE model_version = 'v2'
)
SELECT *
FROM (SELECT request_id FROM score_requests)
JOIN $column_per_feature USING (request_id)
