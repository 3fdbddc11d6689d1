-- uses: csv_texts, csv_numbers=numbers(csv_texts)
SELECT city_id,
       try_cast(if(length(texts[2]) = 19, texts[2] || 'Z', texts[2]) AS TIMESTAMPTZ) AS event_time,
       line_no, texts[1] AS city, numbers[3] AS aqi_score, texts[4] AS aqi_category, texts[5] AS primary_pollutant,
       numbers[6] AS co, numbers[7] AS nitric_oxide, numbers[8] AS no2, numbers[9] AS o3,
       numbers[10] AS so2, numbers[11] AS pm2_5, numbers[12] AS pm10, numbers[13] AS nh3,
       numbers[14] AS temperature, numbers[15] AS feels_like, numbers[16] AS pressure, numbers[17] AS humidity,
       numbers[18] AS wind_speed, numbers[19] AS wind_deg, numbers[20] AS clouds
FROM csv_numbers
WHERE len(texts) = 20 AND event_time IS NOT NULL
  AND regexp_full_match(texts[2], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
QUALIFY line_no = max(line_no) OVER (PARTITION BY city_id, event_time)
