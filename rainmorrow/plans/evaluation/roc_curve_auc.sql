WITH trials AS (
    SELECT rained, rain_prob, unnest(range(200))::INT AS threshold_no FROM $current_errors
),
marked AS (
    SELECT
        *,
        CASE threshold_no WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE threshold_no / 199 END
            AS threshold
    FROM trials
),
points AS (
    SELECT
        threshold_no, threshold,
        count(*) FILTER (rain_prob > threshold AND rained = 1) AS tp,
        count(*) FILTER (rain_prob > threshold AND rained = 0) AS fp,
        coalesce(tp / nullif(sum(rained), 0), 0) AS tpr,
        coalesce(fp / nullif(sum(1 - rained), 0), 0) AS fpr
    FROM marked
    GROUP BY threshold_no, threshold
),
strips AS (
    SELECT *, (fpr - lead(fpr) OVER rising) * (tpr + lead(tpr) OVER rising) / 2 AS area
    FROM points
    WINDOW rising AS (ORDER BY threshold_no)
)
SELECT * EXCLUDE (area), sum(area) OVER () AS auc FROM strips
