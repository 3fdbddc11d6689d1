-- uses: refreshed
SELECT city_id, event_time, aqi_score, aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate FROM refreshed
