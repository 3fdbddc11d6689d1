WITH lines AS (
    SELECT entry_id, city_id, 'candidate' AS section, place, line.candidate AS item, line.rmse AS figure, line.mae, line.r2
    FROM model_versions, unnest(candidate_metrics) WITH ORDINALITY AS listed(line, place)
    UNION ALL
    SELECT entry_id, city_id, 'excluded', place, name, NULL, NULL, NULL
    FROM model_versions, unnest(['temperature', 'feels_like', 'pressure', 'humidity', 'wind_speed', 'wind_deg', 'clouds'])
        WITH ORDINALITY AS listed(name, place)
    WHERE NOT coalesce(list_contains(feature_columns, name), false)
    UNION ALL
    SELECT entry_id, city_id, 'weather_missing', place, line.feature, line.fraction, NULL, NULL
    FROM model_versions, unnest(weather_missing) WITH ORDINALITY AS listed(line, place)
    UNION ALL
    SELECT entry_id, city_id, 'top_feature', place, line.feature, line.importance, NULL, NULL
    FROM model_versions, unnest(top_features) WITH ORDINALITY AS listed(line, place)
)
SELECT entry_id, section,
       row_number() OVER (PARTITION BY entry_id, section ORDER BY if(section = 'weather_missing', item, ''), place)::INTEGER
           AS line_no,
       city_id, item,
       if(isfinite(figure), figure, NULL) AS figure,
       if(isfinite(mae), mae, NULL) AS mae,
       if(isfinite(r2), r2, NULL) AS r2
FROM lines
WHERE item IS NOT NULL
QUALIFY section <> 'top_feature' OR line_no <= 8
