-- uses: terms, feature_freshness, refreshed, feature_values=by_feature(refreshed)
WITH recent AS (
    SELECT city_id, feature, coalesce(value, 0) AS value FROM feature_values
    QUALIFY row_number() OVER (PARTITION BY city_id, feature ORDER BY event_time DESC) <= 200
),
importances AS (
    SELECT city_id, feature, place, round(avg(abs(weight * distance)), 9) AS importance
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY city_id, feature) AS distance FROM recent)
    JOIN terms USING (city_id, feature)
    GROUP BY ALL
),
computed AS (SELECT city_id, list(feature ORDER BY importance DESC, place)[:12] AS names FROM importances GROUP BY city_id)
SELECT city_id, entry_id, model_version, trained_at, len(feature_columns)::INTEGER AS feature_count, latest_event_time,
       age_minutes, freshness,
       CASE WHEN len(top_features) > 0 THEN 'precomputed' WHEN names IS NULL THEN 'none' ELSE 'computed' END
           AS importance_source,
       if(len(top_features) > 0, [top.feature FOR top IN top_features], coalesce(names, [])) AS leading_features
FROM models JOIN feature_freshness USING (city_id) LEFT JOIN computed USING (city_id)
