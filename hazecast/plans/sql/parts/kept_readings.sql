-- uses: air_readings_upsert, reading_scores
SELECT air_readings_upsert.*, aqi_score, aqi_category, primary_pollutant
FROM air_readings_upsert JOIN reading_scores USING (reading_id)
