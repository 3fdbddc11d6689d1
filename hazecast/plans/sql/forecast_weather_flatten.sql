-- uses: forecast_weather_texts, forecast_weather_numbers=numbers(forecast_weather_texts)
SELECT response_id, item_no, city_id, event_time,
       numbers[1] AS temperature, numbers[2] AS feels_like, numbers[3] AS pressure, numbers[4] AS humidity,
       numbers[5] AS wind_speed, numbers[6] AS wind_deg, numbers[7] AS clouds
FROM forecast_weather_numbers
WHERE event_time IS NOT NULL
