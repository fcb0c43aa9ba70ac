-- The enclosing query's `cells`, each with its value in every tier of `fills`.
SELECT
    cells.*,
    own.fill_value AS station_month_fill,
    monthly.fill_value AS month_fill,
    overall.fill_value AS global_fill,
    coalesce(cells.value, own.fill_value, monthly.fill_value, overall.fill_value) AS filled_value
FROM cells
LEFT JOIN (FROM fills WHERE tier = 'station_month') own USING (reading, station, month_no)
LEFT JOIN (FROM fills WHERE tier = 'month') monthly USING (reading, month_no)
LEFT JOIN (FROM fills WHERE tier = 'global') overall USING (reading)
