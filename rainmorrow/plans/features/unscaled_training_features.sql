-- One row per usable row and feature, filled from the usable rows themselves.
WITH reports AS $usable_rows,
filled AS (
    FROM (SELECT row_key, month_no FROM reports)
    JOIN $self_filled_numbers USING (row_key)
    JOIN $self_filled_texts USING (row_key)
)
SELECT obs_id, rained, feature, value
FROM $feature_values
JOIN reports USING (row_key)
