-- The enclosing query's `classes`, with each one's `quota` of a fifth of all `candidates`.
WITH shares AS (
    SELECT *, sum(candidates) OVER () AS total, (total + 4) // 5 AS wanted FROM classes
),
floors AS (
    SELECT *, candidates * wanted // total AS whole, candidates * wanted - whole * total AS rest
    FROM shares
)
SELECT
    * EXCLUDE (total, wanted, whole, rest),
    (whole + (
        row_number() OVER (ORDER BY rest DESC, rain_tomorrow) <= wanted - sum(whole) OVER ()
    )::INT)::BIGINT AS quota
FROM floors
