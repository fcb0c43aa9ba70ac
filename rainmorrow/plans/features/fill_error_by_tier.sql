WITH history AS $clean_observations,
fills AS (WITH reports AS (FROM history WHERE obs_date < '2023-01-01') FROM $median_tiers),
cells AS (WITH reports AS (FROM history) FROM $numeric_values),
trials AS (
    SELECT
        reading,
        if(obs_date >= '2023-01-01', value, NULL) AS truth,
        unnest(['station_month', 'month', 'global']) AS start_tier,
        unnest([station_month_fill, month_fill, global_fill]) AS first_guess,
        unnest([
            coalesce(station_month_fill, month_fill, global_fill),
            coalesce(month_fill, global_fill),
            global_fill
        ]) AS guess
    FROM $cells_with_fills
)
SELECT
    reading, start_tier,
    count(truth) FILTER (guess IS NOT NULL) AS value_count,
    count(truth) FILTER (first_guess IS NOT NULL) AS start_tier_count,
    avg(abs(truth - guess)) AS mae
FROM trials
GROUP BY ALL
