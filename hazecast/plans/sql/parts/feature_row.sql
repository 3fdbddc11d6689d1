SELECT city_id, event_time, ow_aqi, aqi_score, aqi_category, primary_pollutant, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds, hour, day, month, weekday, is_weekend,
       aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate, 0 AS forecast_horizon
FROM $rows
