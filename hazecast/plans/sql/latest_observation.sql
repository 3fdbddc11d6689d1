-- uses: refreshed
SELECT city_id, city, event_time, event_time_local, aqi_score, aqi_category, primary_pollutant,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
FROM cities LEFT JOIN refreshed USING (city_id)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC) = 1
