-- uses: rescored_features, rescored_lags=lagged(rescored_features), repaired=localized(rescored_lags)
SELECT city_id, event_time, aqi_score, aqi_category, primary_pollutant, hour, day, month, weekday, is_weekend,
       aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate,
       round_even(stored.aqi_score, 0) IS DISTINCT FROM aqi_score AS score_changed,
       stored.aqi_category IS DISTINCT FROM aqi_category AS category_changed,
       stored.primary_pollutant IS DISTINCT FROM primary_pollutant AS primary_changed,
       round(stored.aqi_lag_1h, 8) IS DISTINCT FROM round(aqi_lag_1h, 8)
           OR round(stored.aqi_rolling_3h, 8) IS DISTINCT FROM round(aqi_rolling_3h, 8)
           OR round(stored.aqi_rolling_24h, 8) IS DISTINCT FROM round(aqi_rolling_24h, 8)
           OR round(stored.aqi_change_rate, 8) IS DISTINCT FROM round(aqi_change_rate, 8) AS lags_changed
FROM repaired
WHERE score_changed OR category_changed OR primary_changed OR lags_changed
