-- uses: current_weather_texts, current_weather_numbers=numbers(current_weather_texts)
SELECT response_id, city_id,
       CASE WHEN time_assumed THEN date_trunc('second', fetched_at) ELSE to_timestamp((body ->> '$.dt')::BIGINT) END
           AS event_time,
       time_assumed,
       numbers[1] AS temperature, numbers[2] AS feels_like, numbers[3] AS pressure, numbers[4] AS humidity,
       numbers[5] AS wind_speed, numbers[6] AS wind_deg, numbers[7] AS clouds
FROM current_weather_numbers
