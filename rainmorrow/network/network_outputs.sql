-- Both saved networks' outputs for the complete rows of the enclosing query's `features`.
WITH RECURSIVE layers AS (
    SELECT
        * EXCLUDE (weights, bias),
        list_transform(
            bias, lambda b, j: {'bias': b, 'weights': list_transform(weights, lambda w: w[j])}
        ) AS units
    FROM model_layers
),
signals AS (
    SELECT
        row_key, model_version, unnest(['regressor', 'classifier']) AS network, 0 AS depth,
        list(value ORDER BY feature_no) AS signal
    FROM features
    GROUP BY row_key, model_version
    HAVING count(value) = 25
    UNION ALL
    SELECT
        row_key, model_version, network, layer_no,
        list_transform(
            list_transform(units, lambda u: u.bias + list_dot_product(signal, u.weights)),
            lambda z: if(activation = 'relu', greatest(z, 0), 1 / (1 + exp(-z)))
        )
    FROM (SELECT *, depth + 1 AS layer_no FROM signals)
    JOIN layers USING (model_version, network, layer_no)
)
SELECT
    row_key, model_version,
    max(signal[1]) FILTER (network = 'regressor') AS predicted_mm,
    max(signal[1]) FILTER (network = 'classifier') AS rain_prob
FROM signals
WHERE depth = 3
GROUP BY ALL
