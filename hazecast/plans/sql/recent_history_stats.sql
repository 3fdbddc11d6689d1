-- uses: recent_series, recent_lags=next_lags(recent_series)
SELECT city_id, scores_used, aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate FROM recent_lags
