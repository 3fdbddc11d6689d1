-- uses: forecast_weather_flatten
SELECT *, item_no AS weather_id FROM forecast_weather_flatten
QUALIFY response_id = max(response_id) OVER (PARTITION BY city_id)
