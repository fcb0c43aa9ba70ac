-- The prepared rows that a network can learn from.
SELECT *, (rain_tomorrow = 'Yes')::INT AS rained
FROM $linked_reports
WHERE listed AND NOT sparse AND labelled AND usable
