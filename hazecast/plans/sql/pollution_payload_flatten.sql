-- uses: pollution_texts, pollution_numbers=numbers(pollution_texts)
SELECT response_id, item_no, city_id, endpoint, event_time,
       CASE WHEN regexp_full_match(item ->> '$.main.aqi', '[0-9]{1,9}') THEN (item ->> '$.main.aqi')::INTEGER ELSE 0 END
           AS ow_aqi,
       numbers[1] AS co, numbers[2] AS nitric_oxide, numbers[3] AS no2, numbers[4] AS o3,
       numbers[5] AS so2, numbers[6] AS pm2_5, numbers[7] AS pm10, numbers[8] AS nh3
FROM pollution_numbers
WHERE event_time IS NOT NULL
