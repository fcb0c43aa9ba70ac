WITH reports AS (SELECT *, request_id AS row_key FROM score_requests)
SELECT * RENAME (row_key AS request_id) FROM $unencodable_values
