WITH binned AS (SELECT *, least(floor(10 * rain_prob), 9) AS bin_no FROM $current_errors)
SELECT
    bin_no,
    count(rain_prob) AS row_count,
    avg(rain_prob) AS mean_prob,
    avg(rained) AS rain_share,
    avg((rain_prob - rained) ** 2) AS brier
FROM (SELECT unnest(range(10))::INT AS bin_no)
LEFT JOIN binned USING (bin_no)
GROUP BY bin_no
