-- uses: refreshed
SELECT city_id, event_time, aqi_score,
       coalesce(co, median(co) OVER (), 0) AS co,
       coalesce(nitric_oxide, median(nitric_oxide) OVER (), 0) AS nitric_oxide,
       coalesce(no2, median(no2) OVER (), 0) AS no2,
       coalesce(o3, median(o3) OVER (), 0) AS o3,
       coalesce(so2, median(so2) OVER (), 0) AS so2,
       coalesce(pm2_5, median(pm2_5) OVER (), 0) AS pm2_5,
       coalesce(pm10, median(pm10) OVER (), 0) AS pm10,
       coalesce(nh3, median(nh3) OVER (), 0) AS nh3,
       coalesce(temperature, median(temperature) OVER (), 0) AS temperature,
       coalesce(feels_like, median(feels_like) OVER (), 0) AS feels_like,
       coalesce(pressure, median(pressure) OVER (), 0) AS pressure,
       coalesce(humidity, median(humidity) OVER (), 0) AS humidity,
       coalesce(wind_speed, median(wind_speed) OVER (), 0) AS wind_speed,
       coalesce(wind_deg, median(wind_deg) OVER (), 0) AS wind_deg,
       coalesce(clouds, median(clouds) OVER (), 0) AS clouds,
       hour, day, month, weekday, is_weekend, aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate,
       forecast_horizon
FROM refreshed
WHERE aqi_score IS NOT NULL
