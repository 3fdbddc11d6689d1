-- uses: weather
SELECT * FROM weather QUALIFY weather_id = max(weather_id) OVER (PARTITION BY city_id, event_time)
