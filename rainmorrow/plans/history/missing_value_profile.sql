WITH reports AS $clean_observations,
cells AS (
    SELECT station, obs_date, reading, value IS NULL AS missing FROM $numeric_values
    UNION ALL
    SELECT station, obs_date, reading, value IS NULL FROM $text_values
)
SELECT
    station, reading,
    count(*) AS row_count,
    count(*) FILTER (missing) AS missing_count,
    missing_count / row_count AS missing_share,
    max(obs_date) FILTER (NOT missing) AS last_reported
FROM cells
GROUP BY station, reading
