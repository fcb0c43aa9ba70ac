-- One row per row of the enclosing query's `filled` and feature.
FROM $encoded_readings
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE row_key)))
