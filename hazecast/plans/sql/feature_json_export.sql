-- uses: refreshed
SELECT city_id, strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%SZ') AS event_time, event_time_local, event_timezone,
       ow_aqi, aqi_score, aqi_category, primary_pollutant, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
FROM refreshed
