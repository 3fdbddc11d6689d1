-- uses: models
SELECT city_id, entry_id, intercept, unnest(feature_columns) AS feature, unnest(weights) AS weight,
       generate_subscripts(weights, 1) AS place
FROM models
