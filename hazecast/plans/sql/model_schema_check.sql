-- uses: feature_names
SELECT entry_id, city_id,
       CASE WHEN coalesce(model_type, '') NOT IN ('sklearn', 'tensorflow_keras') THEN 'unsupported_model_type'
            WHEN coalesce(len(feature_columns), 0) = 0 THEN 'missing_feature_schema'
            WHEN len(strangers) > 0 THEN 'unknown_feature_schema'
            WHEN weights IS NULL
              OR len([weight FOR weight IN weights || [intercept] IF weight IS NULL OR NOT isfinite(weight)]) > 0
                THEN 'missing_model_artifact'
            WHEN len(weights) <> len(feature_columns) THEN 'feature_count_mismatch'
            ELSE 'ok' END AS verdict,
       coalesce(len(feature_columns), 0)::INTEGER AS feature_count,
       coalesce(list_sort(list_distinct(strangers)), []) AS unknown_features
FROM (
    SELECT *, [name FOR name IN feature_columns IF name IS NULL OR NOT list_contains(known, name)] AS strangers
    FROM model_versions, (SELECT list(feature) AS known FROM feature_names)
)
