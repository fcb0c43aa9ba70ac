-- Commonest texts of the enclosing query's `reports`.
WITH cells AS $text_values,
votes AS (SELECT *, count(value) AS votes FROM $values_by_tier GROUP BY ALL)
SELECT
    tier, station, month_no, reading,
    sum(votes)::BIGINT AS value_count,
    first(value ORDER BY votes DESC, value) AS fill_value,
    max(votes) AS fill_count
FROM votes
GROUP BY ALL
