-- uses: nearest_weather_match
SELECT * FROM nearest_weather_match WHERE event_time IS NOT NULL
