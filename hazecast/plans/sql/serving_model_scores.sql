-- uses: terms, refreshed, feature_values=by_feature(refreshed)
SELECT city_id, event_time, entry_id, intercept + sum(weight * coalesce(value, 0)) AS predicted_aqi_score,
       aqi_score - predicted_aqi_score AS residual
FROM feature_values JOIN terms USING (city_id, feature)
GROUP BY city_id, event_time, entry_id, intercept, aqi_score
