-- uses: readings, readings_by_hour=by_hour(readings)
SELECT city_id, event_time, measured_at, reading_id, count(*) OVER same_hour AS readings_in_hour, ow_aqi,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3
FROM readings_by_hour
WINDOW same_hour AS (PARTITION BY city_id, event_time)
QUALIFY row_number() OVER (same_hour ORDER BY measured_at DESC, reading_id DESC) = 1
