-- uses: weather, weather_by_hour=by_hour(weather)
SELECT city_id, event_time, weather_id, temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
FROM weather_by_hour
WHERE measured_at BETWEEN TIMESTAMPTZ '2025-01-31 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY city_id, event_time ORDER BY measured_at DESC, weather_id DESC) = 1
