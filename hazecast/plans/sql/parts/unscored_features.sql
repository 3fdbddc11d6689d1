-- uses: features
SELECT city_id, event_time, ow_aqi, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3, features AS stored FROM features
