WITH scores AS (
    SELECT
        station, threshold,
        coalesce(2 * sum(said_rain * rained) / nullif(sum(said_rain + rained), 0), 0) AS f1
    FROM $candidate_labels
    GROUP BY ALL
),
saved AS (
    SELECT
        station,
        count(*) AS row_count,
        coalesce(2 * sum(said_rain * rained) / nullif(sum(said_rain + rained), 0), 0) AS saved_f1
    FROM $current_errors
    GROUP BY station
)
SELECT station, row_count, threshold AS best_threshold, f1 AS best_f1, saved_f1
FROM scores
JOIN saved USING (station)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY f1 DESC, threshold) = 1
