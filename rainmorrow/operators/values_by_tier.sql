-- The enclosing query's `cells`, once for each tier that they count in.
SELECT 'station_month' AS tier, station, month_no, reading, value
FROM cells
WHERE station IS NOT NULL AND month_no IS NOT NULL
UNION ALL
SELECT 'month', NULL, month_no, reading, value FROM cells WHERE month_no IS NOT NULL
UNION ALL
SELECT 'global', NULL, NULL, reading, value FROM cells
