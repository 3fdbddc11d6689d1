-- uses: features
SELECT * EXCLUDE (aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate) FROM features
