-- Each distinct request's scaled features under every saved model.
WITH reports AS (SELECT DISTINCT *, request_id AS row_key FROM $clean_requests)
SELECT * FROM $saved_features
