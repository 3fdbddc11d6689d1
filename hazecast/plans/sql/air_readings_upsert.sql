-- uses: readings
SELECT city_id, event_time, reading_id, received_at, ow_aqi, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3
FROM readings
WHERE event_time IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY city_id, event_time)
