-- Medians of the enclosing query's `reports`.
WITH cells AS $numeric_values
SELECT tier, station, month_no, reading, count(value) AS value_count, median(value) AS fill_value
FROM $values_by_tier
GROUP BY ALL
