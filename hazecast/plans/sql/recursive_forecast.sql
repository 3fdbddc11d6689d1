-- uses: forecast_steps, rolled_forecast=rolled(forecast_steps), forecast_lags=next_lags(rolled_forecast)
SELECT city_id, forecast_horizon, event_time, entry_id, aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate,
       predicted_aqi_score
FROM forecast_lags
