-- uses: readings, readings_weather=weather, matched_readings=matched(readings)
SELECT reading_id, city_id, event_time, weather_id, weather_time,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
FROM matched_readings
