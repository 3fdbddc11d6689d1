-- uses: features
SELECT city_id, event_time, aqi_score, aqi_category, primary_pollutant, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
FROM features
ORDER BY event_time DESC, city_id DESC
LIMIT 200
