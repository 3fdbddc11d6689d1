-- uses: newest_readings, reading_scores
SELECT city_id, event_time, reading_id, aqi_score, aqi_category, primary_pollutant,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3, received_at AS updated_at
FROM newest_readings JOIN reading_scores USING (reading_id, city_id, event_time)
