-- uses: current_weather_flatten
SELECT *, response_id AS weather_id FROM current_weather_flatten
QUALIFY response_id = max(response_id) OVER (PARTITION BY city_id, event_time)
