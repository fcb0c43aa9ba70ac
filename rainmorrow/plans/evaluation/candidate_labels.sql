-- Every prediction's label at each of the 100 candidate thresholds.
SELECT
    station, rained, threshold_no,
    threshold_no * (1 / 99) AS threshold,
    (rain_prob >= threshold)::INT AS said_rain
FROM (SELECT *, unnest(range(100))::INT AS threshold_no FROM $current_errors)
