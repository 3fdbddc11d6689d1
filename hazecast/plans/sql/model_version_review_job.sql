-- uses: model_schema_check, serving_version_choice, first_steps, step_values=by_feature(first_steps)
WITH valid AS (
    SELECT model_versions.*, max(trained_at) OVER (PARTITION BY city_id) AS last_trained
    FROM model_versions JOIN model_schema_check USING (entry_id, city_id)
    WHERE verdict = 'ok'
),
valid_terms AS (
    SELECT city_id, entry_id, intercept, last_trained, unnest(feature_columns) AS feature, unnest(weights) AS weight,
           CASE WHEN regexp_full_match(version_text, '[0-9]{1,9}') THEN version_text::INTEGER ELSE 0 END AS model_version
    FROM valid
),
trials AS (
    SELECT city_id, entry_id, model_version, aqi_lag_1h - aqi_score AS naive_error,
           least(greatest(intercept + sum(weight * coalesce(value, 0)), 0), 500) - aqi_score AS model_error
    FROM step_values JOIN valid_terms USING (city_id, feature)
    WHERE last_trained IS NULL OR event_time > last_trained
    GROUP BY city_id, entry_id, model_version, intercept, event_time, aqi_score, aqi_lag_1h
)
SELECT entry_id, city_id, model_version,
       coalesce(entry_id IN (SELECT entry_id FROM serving_version_choice), false) AS is_serving, count(*) AS test_rows,
       sqrt(avg(model_error ** 2)) AS rmse, avg(abs(model_error)) AS mae, sqrt(avg(naive_error ** 2)) AS persistence_rmse,
       row_number() OVER (PARTITION BY city_id ORDER BY round(rmse, 6), entry_id DESC)::INTEGER AS version_rank
FROM trials
GROUP BY entry_id, city_id, model_version
