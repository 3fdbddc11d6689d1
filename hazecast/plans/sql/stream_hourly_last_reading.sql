-- uses: hourly_readings_clean
SELECT city_id, event_time AS window_start, event_time + INTERVAL 1 HOUR AS window_end, measured_at, reading_id, ow_aqi,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3
FROM hourly_readings_clean
