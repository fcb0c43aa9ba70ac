WITH tested AS (
    WITH classes AS (SELECT rain_tomorrow, count(*) AS candidates FROM $usable_rows GROUP BY ALL)
    SELECT rain_tomorrow, candidates AS row_count, quota AS test_rows FROM $held_out_quota
),
classes AS (SELECT *, row_count - test_rows AS candidates FROM tested)
SELECT
    rain_tomorrow, row_count,
    row_count / sum(row_count) OVER () AS class_share,
    test_rows,
    quota AS val_rows,
    candidates - quota AS train_rows,
    max(candidates - quota) OVER () - train_rows AS synthetic_rows
FROM $held_out_quota
