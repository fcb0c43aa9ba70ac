SELECT
    station,
    count(*) AS raw_rows,
    count(*) FILTER (NOT listed) AS unlisted_rows,
    count(*) FILTER (listed AND sparse) AS sparse_rows,
    count(*) FILTER (listed AND NOT sparse AND NOT labelled) AS unlabelled_rows,
    count(*) FILTER (listed AND NOT sparse AND labelled AND NOT usable) AS unusable_rows,
    count(*) FILTER (listed AND NOT sparse AND labelled AND usable) AS usable_rows
FROM $linked_reports
GROUP BY station
