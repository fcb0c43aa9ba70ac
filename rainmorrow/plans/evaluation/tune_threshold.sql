WITH scores AS (
    SELECT
        threshold_no, threshold,
        count(*) FILTER (said_rain = 1 AND rained = 1) AS tp,
        count(*) FILTER (said_rain = 1 AND rained = 0) AS fp,
        count(*) FILTER (said_rain = 0 AND rained = 1) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM $candidate_labels
    GROUP BY threshold_no, threshold
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM scores
