-- uses: future, future_weather, future_matched=matched(future), future_local=localized(future_matched)
SELECT city_id, forecast_horizon, event_time, aqi_score, aqi_category, primary_pollutant,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds, hour, day, month, weekday, is_weekend
FROM future_local
