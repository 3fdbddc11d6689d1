-- uses: kept_readings, feed=lagged(kept_readings)
SELECT city_id, event_time, reading_id, aqi_score, aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate FROM feed
